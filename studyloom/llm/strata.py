"""Exact ranked search over an index stratified by document length.

A document's length enters its scores only through a small whole number, its normaliser.
Documents of a shard with equal normalisers form a stratum, and a stratum keeps each
term's documents ordered by how often they hold the term.  So the impact of a frequency is
computed once per stratum, and a term's last entry in a stratum bounds what it can add
there.  A query visits strata by falling bound and stops at the first that can no longer
reach its k-th best score; nothing that belongs to the result is skipped.

Scores are whole numbers, so they are the same for any number of shards.  A term's weight
is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` and its impact
``10^9 tf / (1000 tf + 20 m)``, rounded down, where ``m = 50 + 50 n N / L``, rounded down
too, for N documents with terms, L terms in all and n terms in the document.

Each partition of the documents is indexed as it lies, in shards of bounded size, so no
text and no posting is shuffled.  The index keeps postings of the terms asked for; queries
whose terms would not fit a broadcast are asked in several blocks.

Defined results: NULL texts have no terms; a query without terms, and one whose terms no
document holds, finds nothing; rows that share an ``item_id`` are one query with the terms
of all; documents with a NULL id or score 0 are not returned; rows that repeat are found as often
as they occur, ties by ascending ``doc_id``; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .words import slices

QUERY_BLOCK_BYTES = 16_000_000
SHARD_POSTINGS = 8_000_000
VISITED_DOCUMENTS = 2_000  # small strata are visited together up to about this size
SLICE_BYTES = 8_000_000

# Terms are runs of ASCII letters, digits and any characters beyond ASCII; A-Z are lower-cased.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(terms of all texts on end, number of terms of each text)."""
    data = b"\n".join(texts.fill_null("").cast(pa.binary()).to_pylist())
    sizes = pc.binary_length(texts.fill_null("")).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes + np.arange(len(sizes))
    data = np.frombuffer(data.translate(_FOLDED) + b" ", np.uint8)
    inside = np.concatenate([[False], data != 32])
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])
    # Each piece runs from one term's start to the next; what follows the term is trimmed.
    offsets = pa.py_buffer(np.append(begins, len(data)).astype(np.int32))
    terms = pa.Array.from_buffers(pa.string(), len(begins), [None, offsets, pa.py_buffer(data)])
    return terms, np.diff(np.append(np.searchsorted(begins, starts), len(begins)))


def trimmed(terms: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(terms, " ")


def _held_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, n, codes, tfs): the number of terms of each document and those asked for."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(shared.value, pa.string())
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, n = split_terms(part["text"])
                coded = found.dictionary_encode()
                known = pc.fill_null(pc.index_in(trimmed(coded.dictionary), asked), -1).to_numpy()
                codes = known[coded.indices.to_numpy()] if len(found) else np.zeros(0, np.int64)
                rows = np.repeat(np.arange(len(n)), n)
                pairs, tfs = np.unique((rows * len(asked) + codes)[codes >= 0], return_counts=True)
                rows, codes = np.divmod(pairs, max(len(asked), 1))
                offsets = np.searchsorted(rows, np.arange(len(n) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, values.astype(np.int32)) for values in (codes, tfs)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n), *lists], ["doc_id", "n", "codes", "tfs"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, codes array<int>, tfs array<int>")


class StratifiedIndex:
    """The postings of one shard by stratum, term and frequency.

    ``m``, ``codes`` and ``tfs`` describe the shard's documents, ``weights`` the terms.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, codes: np.ndarray, tfs: np.ndarray, weights: np.ndarray):
        self.doc_ids, self.terms = doc_ids, len(weights)
        normalisers, stratum = np.unique(m, return_inverse=True)
        self.documents = np.bincount(stratum)
        owner = np.repeat(np.arange(len(doc_ids)), sizes)
        cells = stratum[owner] * self.terms + codes
        order = np.lexsort((tfs, cells))
        cells, tfs, self.owner = cells[order], tfs[order].astype(np.int64), owner[order]
        # Equal frequencies of a stratum share one impact.
        most = int(tfs.max(initial=0)) + 1
        kinds, kind = np.unique(cells // self.terms * most + tfs, return_inverse=True)
        of_stratum, tf = np.divmod(kinds, most)
        impacts = 1_000_000_000 * tf // (1000 * tf + 20 * normalisers[of_stratum])
        self.scores = weights[cells % self.terms] * impacts[kind]
        self.used = np.unique(cells)  # the (stratum, term) cells that have postings
        self.begin = np.append(np.searchsorted(cells, self.used), len(cells))
        self.bounds = self.scores[self.begin[1:] - 1]

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the k best documents for the term codes of a query."""
        strata = np.arange(len(self.documents))
        cells = (strata[:, None] * self.terms + query).ravel()
        at = np.minimum(np.searchsorted(self.used, cells), len(self.used) - 1)
        held = self.used[at] == cells
        at, stratum = at[held], np.repeat(strata, len(query))[held]
        bounds = np.bincount(stratum, self.bounds[at], len(strata))
        visits = np.argsort(-bounds, kind="stable")
        place = np.empty_like(visits)
        place[visits] = strata
        by_visit = np.argsort(place[stratum], kind="stable")
        at, turn = at[by_visit], place[stratum][by_visit]
        seen = np.cumsum(self.documents[visits]) // VISITED_DOCUMENTS
        edges = [0, *(np.flatnonzero(np.diff(seen)) + 1).tolist(), len(visits)]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start, end in zip(edges, edges[1:]):
            least = scores[-1] if len(scores) == k else 1
            if bounds[visits[start]] < least:
                break
            some = at[slice(*np.searchsorted(turn, [start, end]))]
            lengths = self.begin[some + 1] - self.begin[some]
            ends = np.cumsum(lengths)
            entries = np.repeat(self.begin[some] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
            # Sums stay below 2**53, so adding them as doubles is exact.
            found, place_of = np.unique(self.owner[entries], return_inverse=True)
            sums = np.bincount(place_of, self.scores[entries], len(found)).astype(np.int64)
            good = sums >= least
            docs, scores = np.append(docs, self.doc_ids[found[good]]), np.append(scores, sums[good])
            first = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[first], scores[first]
        return docs, scores


def _search(held: DataFrame, queries: list[tuple[int, list[int]]], weights: list[int], k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best of each shard for each query."""
    shared = held.sparkSession.sparkContext.broadcast((queries, np.array(weights, np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        shard: list[pa.RecordBatch] = []

        def answer() -> pa.RecordBatch:
            table = pa.Table.from_batches(shard).combine_chunks()
            codes, tfs = (table[name].combine_chunks() for name in ("codes", "tfs"))
            index = StratifiedIndex(
                table["doc_id"].to_numpy(),
                table["m"].to_numpy(),
                pc.list_value_length(codes).to_numpy(),
                codes.flatten().to_numpy(),
                tfs.flatten().to_numpy(),
                weights,
            )
            shard.clear()
            found = [(item, *index.best(np.array(terms), k)) for item, terms in queries]
            items = np.repeat([item for item, _, _ in found], [len(docs) for _, docs, _ in found])
            docs, scores = (np.concatenate([part[i] for part in found]) for i in (1, 2))
            return pa.RecordBatch.from_pydict({"item": items.astype(np.int64), "doc_id": docs, "score": scores})

        postings = 0
        for batch in batches:
            shard.append(batch)
            postings += len(batch["codes"].flatten())
            if postings > SHARD_POSTINGS:
                yield answer()
                postings = 0
        if shard:
            yield answer()

    return held.select("doc_id", "m", "codes", "tfs").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _asked(queries: DataFrame) -> DataFrame:
    """(item_id, term): the distinct terms of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                terms, n = split_terms(part["text"])
                items = part["item_id"].take(pa.array(np.repeat(np.arange(len(n)), n)))
                yield pa.RecordBatch.from_arrays([items, trimmed(terms)], ["item_id", "term"])

    rows = queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "item_id bigint, term string").distinct()


def top_k(docs: DataFrame, queries: DataFrame, k: int = 50, block_bytes: int = QUERY_BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's k best documents.

    ``docs`` has doc_id and text, ``queries`` item_id and text.
    """
    asked = reliable_checkpoint(_asked(queries))
    size = asked.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
    blocks = size // block_bytes + 1
    found = [
        _top_k_of_block(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)
    ]
    return reduce(DataFrame.unionAll, found)


def _top_k_of_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    rows = asked.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).orderBy("item_id").collect()
    terms = sorted({term for row in rows for term in row["terms"]})
    held = reliable_checkpoint(_held_terms(docs, terms))
    documents, length = held.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    counts = dict(held.select(F.explode("codes").alias("code")).groupBy("code").count().collect())
    weights = [floor(1000 * log((2 * documents + 2) / (2 * counts.get(code, 0) + 1))) for code in range(len(terms))]
    code = {term: i for i, term in enumerate(terms)}
    queries = [(i, [code[term] for term in row["terms"]]) for i, row in enumerate(rows)]
    normaliser = F.expr(f"50 + (50 * n * {documents}L) div {max(length or 0, 1)}L")
    some = held.where((F.size("codes") > 0) & F.col("doc_id").isNotNull()).withColumn("m", normaliser)
    best = _search(some, queries, weights, k)

    # Partitions first agree on their best k in groups, so that no task gets all of a query's.
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.spark_partition_id(), F.lit(64))
    near = best.withColumn("part", group).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
    last = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    ranked = near.where(F.col("rank") <= k).withColumn("rank", last).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], "item bigint, item_id bigint")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
