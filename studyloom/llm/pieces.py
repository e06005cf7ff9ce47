"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The vocabulary file compiles into arcs: the normaliser's (a space becomes the visible
space mark, one mark goes before the text), one for each piece, and byte arcs for
characters that no piece holds.  An input composed with them is a lattice of positions,
and its shortest path in the tropical semiring is the encoding.

In a unigram vocabulary an arc weighs minus the piece's score.  In a merge vocabulary the
state is the last piece, and a pair of pieces weighs nothing if merging would leave it
apart, and infinity if merging would have joined across it; then exactly one path is left
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

Paths are found for stretches that no piece crosses, and remembered for those seen before.

Defined results: NULL counts as empty and has no ids; decoding gives every text back that
is valid Unicode; ids beyond the vocabulary fail the job; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Memo, slices, spread, units

SPACE = "▁"
MEMO_UNITS = 200_000
MEMO_PAIRS = 1_000_000
SLICE_BYTES = 2_000_000
DECODED_ROWS = 1_000
_kept: dict[str, PieceTransducer] = {}  # per worker process, so that tasks share what they learned


class PieceTransducer:
    """Finds the cheapest path of pieces through a text.

    ``scores`` maps each piece to its score, ``ids`` each piece to its number, and
    ``byte_ids`` lists the numbers of the 256 byte pieces.  ``merges`` tells a merge
    vocabulary from a unigram one.
    """

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], merges: bool):
        self.ids, self.byte_ids, self.merges = ids, byte_ids, merges
        self.weights = {piece: -score for piece, score in scores.items()}
        self.longest = max(map(len, scores), default=1)
        self.units, self.stretches = Memo(MEMO_UNITS), Memo(MEMO_UNITS)
        self.apart: dict[tuple[str, str], bool] = {}
        self.inside = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.cuts = np.zeros((256, 256), bool)
        for a, b in product(range(128), repeat=2):
            self.cuts[a, b] = (chr(a) + chr(b)).replace(" ", SPACE) not in self.inside
        self.reach: dict[str, int] = {}  # the longest piece that starts with two characters
        self.shorter: dict[str, str] = {}  # the longest piece that a longer one starts with
        for piece in scores:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
            starts = (piece[:end] for end in range(len(piece) - 1, 1, -1))
            self.shorter[piece] = next((start for start in starts if start in scores), piece[:1])
        self.spines: dict[str, tuple[list, list]] = {}
        self.unseen = max(self.weights.values(), default=0.0) + 10.0

    def _merge_spines(self, piece: str) -> tuple[list, list]:
        """The symbols at the piece's left and right edge while merging builds it.

        Each comes with the weight of the merge that ends it; the last one is the piece.
        """
        if piece not in self.spines:
            symbols = list(piece)
            left, right = [], []
            while len(symbols) > 1:
                weight, at = min((self.weights.get(a + b, inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if weight == inf:
                    break
                if at == 0:
                    left.append((symbols[0], weight))
                if at == len(symbols) - 2:
                    right.append((symbols[-1], weight))
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            whole = len(symbols) == 1
            self.spines[piece] = ([*left, (piece, inf)], [*right, (piece, inf)]) if whole else ([], [])
        return self.spines[piece]

    def _stay_apart(self, before: str, after: str) -> bool:
        """Whether merging leaves the border between two adjacent pieces alone."""
        ends, starts = self._merge_spines(before)[1], self._merge_spines(after)[0]
        if not ends or not starts:
            return False
        i = j = 0
        while True:
            (last, last_until), (first, first_until) = ends[i], starts[j]
            across = self.weights.get(last + first, inf)
            if across < last_until and across <= first_until and across < inf:
                return False
            if last_until == first_until == inf:
                return True
            if last_until <= first_until:
                i += 1
            else:
                j += 1

    def _merge_path(self, text: str) -> list[str]:
        """The pieces on the only path of weight nothing, searched depth first.

        Each position has one such path from the start, so one that leads nowhere is given
        up for good.
        """
        path, at, dead = [], 0, set()
        piece = self._longest_piece(text, 0)
        while at < len(text):
            free = at + len(piece) not in dead
            if free and path:
                pair = path[-1], piece
                free = self.apart.get(pair)
                if free is None:
                    free = self.apart[pair] = self._stay_apart(*pair)
            if free:
                path.append(piece)
                at += len(piece)
                piece = self._longest_piece(text, at)
                continue
            while len(piece) == 1:
                dead.add(at)
                piece = path.pop()
                at -= len(piece)
            piece = self.shorter[piece]
        return path

    def _longest_piece(self, text: str, at: int) -> str:
        for end in range(min(len(text), at + self.reach.get(text[at : at + 2], 1)), at + 1, -1):
            if text[at:end] in self.weights:
                return text[at:end]
        return text[at : at + 1]

    def _cheapest_path(self, text: str) -> list[int]:
        """For each position the start of the last piece on its cheapest path."""
        cost, back = [0.0] + [inf] * len(text), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                weight = self.weights.get(piece)
                if weight is None:
                    if end - start > 1:
                        continue
                    weight = self.unseen
                if cost[start] + weight < cost[end]:
                    cost[end], back[end] = cost[start] + weight, start
        return back

    def path(self, text: str) -> list[str]:
        """The pieces on the shortest path; a character without a piece stands alone."""
        if self.merges:
            return self._merge_path(text)
        back = self._cheapest_path(text)
        pieces, end = [], len(text)
        while end:
            pieces.append(text[back[end] : end])
            end = back[end]
        return pieces[::-1]

    def _path_ids(self, text: str) -> bytes:
        """Ids of the shortest path through a stretch, as little-endian 32-bit numbers."""
        found: list[int] = []
        for piece in self.path(text):
            number = self.ids.get(piece)
            found += [number] if number is not None else [self.byte_ids[b] for b in piece.encode()]
        return np.array(found, "<i4").tobytes()

    def _unit_ids(self, distinct: list[bytes]) -> Iterator[bytes]:
        """Ids of units, each cut at every border that no piece spans."""
        inside, parts = self.inside, []
        for unit in (data.decode().replace(" ", SPACE) for data in distinct):
            cuts = [i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in inside]
            parts.append([unit[a:b] for a, b in zip([0, *cuts], [*cuts, len(unit)])])
        stretches = list({part for some in parts for part in some})
        if len(self.apart) > MEMO_PAIRS:
            self.apart.clear()
        ids = dict(zip(stretches, self.stretches.look_up(stretches, lambda new: map(self._path_ids, new))))
        return (b"".join(map(ids.__getitem__, some)) for some in parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts on end, number of ids of each text)."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        distinct, codes, counts = units(marked, self.cuts)
        return spread(self.units.look_up(distinct, self._unit_ids), codes, counts, "<i4")


def _read_model(model_file: str) -> tuple:
    """(scores, ids, byte ids, whether it is a merge vocabulary) of a SentencePiece file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only vocabularies that keep the text's characters and mark its start are supported")
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    numbered = list(enumerate(model.pieces))
    plain = {p.piece: (p.score, i) for i, p in numbered if p.type == kinds.NORMAL}
    byte_ids = [i for i, p in numbered if p.type == kinds.BYTE]
    return (
        {piece: score for piece, (score, _) in plain.items()},
        {piece: i for piece, (_, i) in plain.items()},
        byte_ids,
        model.trainer_spec.model_type == 2,
    )


def _transducer(spark: SparkSession, model_file: str) -> Callable[[], PieceTransducer]:
    """A function for tasks that returns their process's transducer."""
    parts = spark.sparkContext.broadcast(_read_model(model_file))

    def make() -> PieceTransducer:
        if model_file not in _kept:
            _kept.clear()
            _kept[model_file] = PieceTransducer(*parts.value)
        return _kept[model_file]

    return make


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) with the ids of each whole text."""
    make = _transducer(docs.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = make()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, sizes = transducer.encode(part["text"])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def spell(ids: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The text of each list of ids, without the space that marks its start."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    parts = spelled.take(ids.flatten())
    lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes, dtype=np.int64)), parts)
    whole = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
    return pa.array([text[1:].decode("utf-8", "replace") for text in whole.to_pylist()], pa.string())


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text): the arcs read backwards, from ids to the text they encode."""
    scores, ids, byte_ids, _ = _read_model(model_file)
    size = max([*ids.values(), *byte_ids]) + 1
    spelled = [b""] * size
    for piece, number in ids.items():
        spelled[number] = piece.replace(SPACE, " ").encode()
    for value, number in enumerate(byte_ids):
        spelled[number] = bytes([value])
    shared = encoded.sparkSession.sparkContext.broadcast(spelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], spell(part["ids"], spelled)], ["doc_id", "ids", "text"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
