"""Fast encoding with a vocabulary file whose tokens never cross white space."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from .words import Memo, spread, units, word_edges

MEMO_WORDS = 300_000
_WORD_END = "</w>"
_SEPARATOR = "\x01"  # encoded between words to find them again
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z become a-z
_kept: dict[str, WordEncoder] = {}  # per worker process, so that tasks share what they learned


class WordEncoder:
    """Encodes texts word by word and remembers the words in use."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self.separator = self._ids(_SEPARATOR)
        self.cuts = word_edges(spaces_join=False)
        self.memo = Memo(MEMO_WORDS)
        if self._ids("One, TWO").tobytes() != b"".join(self._ids(part).tobytes() for part in ("one", ",", " ", "two")):
            raise ValueError("only vocabularies that ignore case and white space are supported")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, units: list[bytes]) -> Iterable[bytes]:
        """The ids of each unit: of words that are all letters many at once, as each ends once."""
        words = [unit.decode() for unit in units]
        found: dict[str, bytes] = {}
        letters = [word for word in words if word.isalpha() and word.isascii()]
        others = [word for word in words if not (word.isalpha() and word.isascii())]
        for some in batched(letters, 1000):
            ids = self._ids(" ".join(some))
            self._part(found, some, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        for some in batched(others, 1000):
            ids = self._ids("".join(f"{w} {_SEPARATOR} " for w in some))
            self._part(found, some, ids, np.flatnonzero(ids == self.separator[0]) + 1, 1)
        return map(found.__getitem__, words)

    def _part(self, found: dict[str, bytes], words: tuple[str, ...], ids: np.ndarray, ends: np.ndarray, extra: int) -> None:
        """Give each word the ids up to its end; encode one word at a time where the ends do not fit."""
        if len(ends) == len(words) and len(self.separator) == 1:
            data, ends = ids.tobytes(), (4 * ends).tolist()
            found.update((w, data[a : b - 4 * extra]) for w, a, b in zip(words, [0, *ends], ends))
        else:
            found.update((w, self._ids(w).tobytes()) for w in words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts on end, number of ids of each text)."""
        distinct, codes, counts = units(texts, self.cuts, _LOWER)
        return spread(self.memo.look_up(distinct, self._learn), codes, counts, "<u4")


def word_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], WordEncoder]:
    """A function for tasks that returns their process's encoder.

    The definition travels by broadcast, so executors need no copy of the file; its size
    is that of one vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encoder() -> WordEncoder:
        if tokenizer_file not in _kept:
            _kept.clear()
            _kept[tokenizer_file] = WordEncoder(definition.value)
        return _kept[tokenizer_file]

    return encoder
