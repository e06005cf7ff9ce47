"""Byte-level BPE encoding and decoding in padded matrices.

A text is cut by the vocabulary's split pattern.  Distinct new parts become rows of byte
ids, grouped by length and padded to one width.  In each round every row merges its
leftmost pair of the lowest rank, found in a hash table of pairs, and closes the gap; rows
without a pair left are done.  Parts are remembered while they stay in use, so that a word
is merged once and not at each occurrence.

A part of more than ``LONGEST_ROW`` bytes, such as a long run of digits, would need as many
rounds; it takes its pairs in the same order from a heap instead.

Defined results: NULL counts as empty and has no ids; decoding gives the exact bytes back;
NULL lists decode to no bytes; ids beyond the vocabulary fail the job; rows that repeat and
equal texts get equal ids; special tokens in a text are ordinary text; other columns are
ignored.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Memo, slices, spread, units, word_edges

# The split pattern published with the vocabulary files; ids depend on it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_ROW = 512
MATRIX_CELLS = 1 << 20
MEMO_UNITS = 150_000
SLICE_BYTES = 2_000_000
DECODED_IDS = 1_000_000
_TABLE_BITS = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, for hashing
_FREE = np.uint64(2**64 - 1)
_NO_PAIR = np.iinfo(np.int32).max
_kept: dict[str, BytePairEncoder] = {}  # per worker process, so that tasks share what they learned


class BytePairEncoder:
    """``ranks`` maps each token's bytes to its rank, which is its id too."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.cuts = word_edges() if pattern == PATTERN else np.zeros((256, 256), bool)
        self.memo = Memo(MEMO_UNITS)
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.padding = max(ranks.values()) + 1
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._fill_table(np.array(pairs, np.int64).reshape(-1, 3))

    def _keys(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        return keys, ((keys * _SPREAD) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _fill_table(self, pairs: np.ndarray) -> None:
        """Put each pair in the first free slot from its hash on."""
        if len(pairs) > 1 << (_TABLE_BITS - 1):
            raise ValueError("the vocabulary has too many pairs for the table")
        keys, slots = self._keys(pairs[:, 0], pairs[:, 1])
        ranks = pairs[:, 2]
        self.table_keys = np.full(1 << _TABLE_BITS, _FREE)
        self.table_ranks = np.full(1 << _TABLE_BITS, _NO_PAIR, np.int32)
        while len(keys):
            free = self.table_keys[slots] == _FREE
            self.table_keys[slots[free]] = keys[free]
            placed = self.table_keys[slots] == keys
            self.table_ranks[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]
            slots = (slots[~placed] + 1) % len(self.table_keys)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; pairs that never merge get the largest number."""
        keys, slots = self._keys(left, right)
        seen = self.table_keys[slots]
        ranks = np.where(seen == keys, self.table_ranks[slots], _NO_PAIR)
        open_ = np.nonzero((seen != keys) & (seen != _FREE))
        keys, slots = keys[open_], slots[open_]
        while len(keys):
            slots = (slots + 1) % len(self.table_keys)
            seen = self.table_keys[slots]
            hit, on = seen == keys, (seen != keys) & (seen != _FREE)
            ranks[tuple(axis[hit] for axis in open_)] = self.table_ranks[slots[hit]]
            open_, keys, slots = tuple(axis[on] for axis in open_), keys[on], slots[on]
        return ranks

    def merge_rows(self, ids: np.ndarray) -> list[bytes]:
        """The ids left in each row of a padded matrix, as little-endian 32-bit numbers."""
        done = [b""] * len(ids)
        owners = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            width = ids.shape[1]
            rows = np.arange(len(ids))
            at = ranks.argmin(axis=1) if width > 1 else rows * 0
            lowest = ranks[rows, at] if width > 1 else np.full(len(ids), _NO_PAIR)
            over = lowest == _NO_PAIR
            for owner, row in zip(owners[over], ids[over]):
                done[owner] = row[row != self.padding].astype("<i4").tobytes()
            ids, ranks, owners, at, lowest = ids[~over], ranks[~over], owners[~over], at[~over], lowest[~over]
            if not len(ids):
                break
            rows = np.arange(len(ids))
            ids[rows, at] = lowest
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(ids), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(ids), width - 2)
            for first in (at - 1, at):  # the pairs that the new token now forms
                some = (first >= 0) & (first < width - 2)
                row, column = rows[some], first[some]
                ranks[row, column] = self.pair_ranks(ids[row, column], ids[row, column + 1])
        return done

    def merge_long(self, part: bytes) -> bytes:
        """The same merges for one long part, by a heap of its pairs."""
        tokens: list[bytes | None] = [part[i : i + 1] for i in range(len(part))]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))

        def rank(i: int) -> int | None:
            return self.ranks.get(tokens[i] + tokens[after[i]]) if i >= 0 and after[i] < len(part) else None

        heap = [(r, i) for i in range(len(part)) if (r := rank(i)) is not None]
        heapify(heap)
        while heap:
            lowest, i = heappop(heap)
            if tokens[i] is None or rank(i) != lowest:
                continue  # one side has merged since
            gone = after[i]
            tokens[i] += tokens[gone]
            tokens[gone], after[i] = None, after[gone]
            if after[i] < len(part):
                before[after[i]] = i
            for first in (before[i], i):
                if (r := rank(first)) is not None:
                    heappush(heap, (r, first))
        return np.array([self.ranks[token] for token in tokens if token is not None], "<i4").tobytes()

    def encode_parts(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """The ids of distinct parts that the pattern has cut."""
        found, by_width = {}, defaultdict(list)
        for part in parts:
            whole = self.ranks.get(part)
            if whole is not None:
                found[part] = whole.to_bytes(4, "little")
            elif len(part) > LONGEST_ROW:
                found[part] = self.merge_long(part)
            else:
                by_width[-(-len(part) // 4) * 4].append(part)
        for width, some in by_width.items():
            for start in range(0, len(some), MATRIX_CELLS // width):
                block = some[start : start + MATRIX_CELLS // width]
                values = np.frombuffer(b"".join(part.ljust(width, b"\0") for part in block), np.uint8)
                ids = self.byte_ids[values].reshape(len(block), width)
                ids[np.arange(width) >= np.array(list(map(len, block)))[:, None]] = self.padding
                found.update(zip(block, self.merge_rows(ids)))
        return found

    def _encode_units(self, distinct: list[bytes]) -> Iterator[bytes]:
        parts = [[part.encode() for part in self.pattern.findall(unit.decode())] for unit in distinct]
        ids = self.encode_parts(list({part for some in parts for part in some}))
        return (b"".join(map(ids.__getitem__, some)) for some in parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts on end, number of ids of each text)."""
        distinct, codes, counts = units(texts, self.cuts)
        return spread(self.memo.look_up(distinct, self._encode_units), codes, counts, "<i4")


def read_ranks(file_name: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: in each line a token in base 64 and its rank."""
    with open(file_name, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _encoder(spark: SparkSession, ranks_file: str, pattern: str) -> Callable[[], BytePairEncoder]:
    """A function for tasks that returns their process's encoder; the ranks travel by broadcast."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
    name = f"{ranks_file} {pattern}"

    def make() -> BytePairEncoder:
        if name not in _kept:
            _kept.clear()
            _kept[name] = BytePairEncoder(ranks.value, pattern)
        return _kept[name]

    return make


def encode(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) with the ids of each whole text."""
    make = _encoder(docs.sparkSession, ranks_file, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, sizes = encoder.encode(part["text"])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, data) with the bytes that the ids stand for."""
    ranks = read_ranks(ranks_file)
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(spelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.list_value_length(batch["ids"]), 0).to_numpy()
            block = np.cumsum(sizes, dtype=np.int64) // DECODED_IDS
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                data, lengths = spread(shared.value, part["ids"].flatten().to_numpy(), sizes[start:end], "u1")
                offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, offsets, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, data binary")
