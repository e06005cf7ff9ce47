"""Words of many texts at once, as codes into their distinct words.

Texts repeat a small set of words very often, so operators work once on each distinct word
of a slice and spread the result over the texts with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16_000_000


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts stay near the given size, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct words, the code of every word in text order, word count of each text).

    Words are what lies between white space of ASCII, so some may be empty.
    """
    texts = texts.fill_null("")
    for space in "\n\t\r\v\f":
        texts = pc.replace_substring(texts, space, " ")
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), pc.list_value_length(words).to_numpy()


class Memo:
    """Remembers results for keys in use: each time it fills, it drops those unused since it last did."""

    def __init__(self, size: int):
        self.size = size
        self.recent: dict = {}
        self.older: dict = {}

    def look_up(self, keys: list, find: Callable[[list], Iterable]) -> list:
        """The result for each of the distinct ``keys``; ``find`` gives those not remembered."""
        if len(self.recent) > self.size:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, keys))
        missing = [i for i, result in enumerate(found) if result is None]
        for i in missing:
            found[i] = self.older.get(keys[i])
        new = [i for i in missing if found[i] is None]
        for i, result in zip(new, find([keys[i] for i in new])):
            found[i] = result
        self.recent.update((keys[i], found[i]) for i in missing)
        return found


def spread(known: list[bytes], codes: np.ndarray, counts: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of all texts on end, number of numbers of each text).

    ``known`` holds each distinct unit's numbers as bytes of numpy type ``kind``, ``codes``
    the units in text order and ``counts`` the units of each text.
    """
    length = np.fromiter(map(len, known), np.int64, len(known)) // np.dtype(kind).itemsize
    begin, sizes = np.cumsum(length) - length, length[codes]
    ends = np.cumsum(sizes)
    at = np.repeat(begin[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    until = np.concatenate([[0], ends])[np.cumsum(counts)]
    return np.frombuffer(b"".join(known), kind)[at], np.diff(until, prepend=0)


def units(texts: pa.Array, cuts: np.ndarray, fold: bytes | None = None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct units, the code of every unit in text order, number of units of each text).

    ``cuts[a, b]`` tells whether no token holds byte a before byte b, so that texts can be
    cut there.  ``fold`` maps each byte to the one that stands for it.
    """
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(joined.translate(fold), np.uint8)
    first = np.zeros(len(data) + 1, bool)
    if len(data):
        first[1:-1] = cuts[data[:-1], data[1:]]
    first[0] = True
    first[ends] = True
    first[-1] = False
    starts = np.flatnonzero(first)
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), counts


def word_edges(spaces_join: bool = True) -> np.ndarray:
    """Cuts for tokens that hold letters, digits or other signs, each possibly after one space.

    Only ASCII is told apart, so other characters stay with their neighbours.  An
    apostrophe may start a contraction and stays with what follows.  ``spaces_join`` tells
    whether white space can belong to a token at all.
    """
    kind = np.full(256, "?")
    for value in map(chr, range(33, 127)):
        kind[ord(value)] = "a" if value.isalpha() else "1" if value.isdigit() else "'" if value == "'" else "."
    kind[list(b" \t\n\r\v\f")] = " "
    sure = {"a1", "a ", "a.", "a'", "1a", "1 ", "1.", "1'", ". ", "' ", ".a", ".1"}
    if not spaces_join:
        sure |= {" a", " 1", " .", " '", " ?"}
    return np.array([[a + b in sure for b in kind] for a in kind])
