"""SimHash near-duplicates: exact comparison of 64-bit fingerprints in tiles.

A fingerprint holds the majority bits of the text's shingle hashes.  Equal fingerprints
collapse first.  The distinct ones are ordered by population count and compared tile
against tile with an exclusive-or and a bit count; tiles whose population counts lie
further apart than the radius are skipped, as no pair in them can be close enough.

So that the work can be dealt to many tasks, fingerprints are compared within cells.  The
64 bits are cut into radius + 2 blocks; fingerprints within the radius agree in two blocks
at least, so a cell for each choice of two blocks and their bits loses no pair.  A cell
with more than ``CELL_ROWS`` fingerprints is split into a grid of smaller ones.  Each
task returns a spanning forest of its links instead of all pairs.

Defined results: NULL text counts as empty; a text without words has fingerprint zero and
links like any other; a text with fewer words than a shingle is one shingle; rows that
repeat a doc_id or a text share a component; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import reliable_checkpoint

BITS = 64
HASH_SEED = 42
TILE_ROWS = 1024
CELL_ROWS = 16_384

# For each byte value, its eight bits as eight one-byte counters in one number.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view("<u8").ravel()


def shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every shingle of the text's words, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    count = max(1, len(words) - words_per_shingle + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of the hashes."""
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    totals = np.zeros(BITS, np.int64)
    for start in range(0, len(octets), 255):  # one-byte counters hold up to 255
        totals += _LANES[octets[start : start + 255]].sum(axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * totals > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's bits as a signed bigint."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [majority_bits(shingle_hashes(text.as_py(), words_per_shingle)) for text in batch["text"]]
            signed = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], signed], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _union(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each linked pair; every root is the smallest position of its set."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_in_tiles(prints: np.ndarray, radius: int, tile: int = TILE_ROWS) -> np.ndarray:
    """For each fingerprint, the position of the first one it is linked to by close pairs."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    ordered = prints[order]
    ones = np.bitwise_count(ordered).astype(np.int64)
    root = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        last = ones[min(i + tile, len(prints)) - 1]
        for j in range(i, len(prints), tile):
            if ones[j] - last > radius:
                break
            close = np.bitwise_count(ordered[i : i + tile, None] ^ ordered[None, j : j + tile]) <= radius
            left, right = np.nonzero(close)
            _union(root, left + i, right + j)
    first = np.empty_like(root)
    first[order] = order[root]
    return first


def close_links(nodes: DataFrame, radius: int) -> DataFrame:
    """(src, dst) node links that connect all fingerprints within the radius of each other.

    ``nodes`` has distinct fingerprints and a node id for each.
    """
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    block = [
        F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << (end - start)) - 1))
        for start, end in zip(cuts, cuts[1:])
    ]
    keys = [
        F.struct(F.lit(n).alias("choice"), block[i].alias("first"), block[j].alias("second"))
        for n, (i, j) in enumerate(combinations(range(len(block)), 2))
    ]
    dealt = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("cell"))
    parts = F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")
    busy = dealt.groupBy("cell").count().where("count > 1").select("cell", parts)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    grid = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(F.col("own"), other).alias("row"), F.greatest(F.col("own"), other).alias("column")),
    )
    placed = dealt.join(busy, "cell").withColumn("own", own).select("node", "fingerprint", "cell", F.explode(grid).alias("square"))

    def link(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        root = link_in_tiles(members["fingerprint"].to_numpy().view(np.uint64), radius)
        linked = root != np.arange(len(root))
        return pa.table({"src": nodes[linked], "dst": nodes[root[linked]]})

    return placed.groupBy("cell", "square").applyInArrow(link, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): 16 hex digits, and the smallest doc_id reachable."""
    prints = reliable_checkpoint(fingerprints(docs, words_per_shingle))
    nodes = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(close_links(nodes, radius))
    labelled = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
