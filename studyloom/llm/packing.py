"""Packing tokenized documents into training sequences by the harmonic method.

A length class holds the documents that fit k times, but not k + 1 times, into a
sequence.  Each class fills its sequences with k documents each, so a task packs its own
documents without looking at others and without a shuffle (Lee and Lee, "A simple on-line
bin-packing algorithm", 1985).  The room that k documents leave is filled by cutting from
the documents that follow, so sequences are full.  What a task has left at its end is cut
into full sequences too, and its last tokens into sequences whose lengths are powers of
two, which need no padding.  Only a class's last sequence that no document follows is
padded.

Defined results: NULL text counts as empty and gives the end token alone; rows that repeat
are packed as often as they occur; an empty table gives no pieces; other columns are
ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import word_encoder
from .words import slices

Piece = tuple[int, int, np.ndarray, int, int, int]  # doc_id, start, ids, doc_tokens, sequence, offset

SLICE_BYTES = 4_000_000
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class HarmonicPacker:
    """Packs the documents of one task; ``add`` and ``close`` yield placed pieces."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.classes: dict[int, list[tuple]] = defaultdict(list)
        self.open_room: list[tuple[int, int]] = []  # sequence, tokens already in it

    def _new_sequence(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[Piece]:
        at, total = 0, len(ids)
        while self.open_room and at < total:
            sequence, used = self.open_room.pop()
            part = ids[at : at + self.capacity - used]
            yield doc_id, at, part, total, sequence, used
            at += len(part)
            if used + len(part) < self.capacity:
                self.open_room.append((sequence, used + len(part)))
        while total - at >= self.capacity:
            yield doc_id, at, ids[at : at + self.capacity], total, self._new_sequence(), 0
            at += self.capacity
        if at < total:
            fits = self.capacity // (total - at)
            self.classes[fits].append((doc_id, at, ids[at:], total))
            if len(self.classes[fits]) == fits:
                yield from self._fill(self.classes.pop(fits))

    def _fill(self, pieces: list[tuple]) -> Iterator[Piece]:
        sequence, used = self._new_sequence(), 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, sequence, used
            used += len(ids)
        if used < self.capacity:
            self.open_room.append((sequence, used))

    def close(self) -> Iterator[Piece]:
        """Place the pieces of classes that never filled a sequence."""
        rest = [piece for fits in sorted(self.classes) for piece in self.classes[fits]]
        self.classes.clear()
        left = sum(len(ids) for _, _, ids, _ in rest)
        room = [(sequence, used, self.capacity) for sequence, used in self.open_room]
        self.open_room.clear()
        for doc_id, start, ids, total in rest:
            while len(ids):
                if not room:
                    room.append((self._new_sequence(), 0, min(self.capacity, 1 << (left.bit_length() - 1))))
                sequence, used, length = room.pop()
                part, ids = ids[: length - used], ids[length - used :]
                yield doc_id, start, part, total, sequence, used
                start, left = start + len(part), left - len(part)
                if used + len(part) < length:
                    room.append((sequence, used + len(part), length))


def pack(docs: DataFrame, tokenizer_file: str, end_token: int = 2, capacity: int = 4096) -> DataFrame:
    """One row per piece: its ids (little-endian unsigned 32-bit) and its place.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's ids
    before it, and ``doc_tokens`` the document's ids with the end token.  ``capacity`` is
    a power of two.
    """
    make_encoder = word_encoder(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        end = np.uint32(end_token)

        def table(pieces: list[Piece]) -> pa.RecordBatch:
            doc_id, start, ids, total, sequence, offset = zip(*pieces) if pieces else ([],) * 6
            columns = [doc_id, start, [part.tobytes() for part in ids], total, sequence, offset]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, sizes = encoder.encode(part["text"])
                placed, at = [], 0
                for doc_id, size in zip(part["doc_id"].to_pylist(), sizes.tolist()):
                    placed += packer.add(doc_id, np.append(ids[at : at + size], end))
                    at += size
                yield table(placed)
        yield table(list(packer.close()))

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)
