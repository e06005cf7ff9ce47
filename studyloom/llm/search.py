"""Exact top-k search with BM25 over an inverted index, pruned by block maxima.

The index is built where the documents lie, in segments of bounded size; statistics are
global, so scores of different segments compare.  Every block of documents has the largest
value each frequent term reaches there (Ding and Suel, "Faster top-k document retrieval
using block-max indexes", 2011); postings of rare terms are added up.  Blocks are visited in
the order of these upper bounds, and each query skips those that cannot reach its k-th best
score.  Documents of a segment are ordered by their leading term, so that blocks hold
similar ones and bounds are tight.  A visited block is scored for many queries by one matrix
product in single precision; what comes within its error of the k-th best is then scored in
double precision.

Segments are dealt to a fixed number of shelves.  A task reads one shelf, segment after
segment, and keeps the best documents found so far for each query, so later segments only
look for better ones, and what tasks return does not grow with the number of segments.  The
best of all shelves are merged.

Queries travel to the shelves in compressed bundles.  Terms are lower-case words without
outer punctuation, compared by 64-bit hash.

Defined results: NULL and empty texts match nothing; scores are rounded to 6 decimals, and
of equal scores the smaller doc_id ranks first; repeated rows are documents of their own;
a query finds itself if it is among the documents; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .words import coded_words, slices

K1, B = 1.2, 0.75
SEGMENT_POSTINGS = 1_000_000  # a segment at work takes about 60 bytes for each
SHELVES = 12
SHELF_SEGMENTS = 64  # at most; very large indexes have more shelves
BLOCK_ROWS = 256
FREQUENT_SHARE = 1 / 32  # of a segment's documents; terms in more of them have block maxima
QUERY_GROUP = 20_000
QUERIES_AT_ONCE = 64
SLACK = 1e-3  # relative; more than single precision can lose in a sum of a few thousand values above 0
_OUTER = ".,;:!?\"'()[]{}|*#%&$\t\r"
_SEGMENT = "segment bigint, doc_ids binary, lengths binary, terms binary, sizes binary, rows binary, counts binary"


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, count) of each distinct term of each text."""
    distinct, codes, sizes = coded_words(texts)
    plain = [word.lower().strip(_OUTER) for word in distinct]
    hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) if w else 0 for w in plain], np.uint64)
    terms, number = np.unique(hashes, return_inverse=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    pairs, counts = np.unique(rows * max(len(terms), 1) + number[codes], return_counts=True)
    rows, number = np.divmod(pairs, max(len(terms), 1))
    some = terms[number] != 0
    return rows[some], terms[number[some]], counts[some]


def similar_order(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The documents ordered by the term they repeat most, then by length."""
    order = np.lexsort((counts, rows))
    last = order[np.append(np.diff(rows[order]) > 0, True)[: len(order)]]
    leading = np.zeros(size, np.uint64)
    leading[rows[last]] = terms[last]
    return np.lexsort((np.bincount(rows, counts, size), leading))


def build_segments(docs: DataFrame) -> DataFrame:
    """Inverted index segments: for each term in order, its documents and its counts there."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        first = 0

        def segment() -> pa.RecordBatch:
            nonlocal number, first
            ids, rows, terms, counts = (np.concatenate(parts) for parts in zip(*held))
            place = similar_order(rows, terms, counts, len(ids))
            ids, rows = ids[place], np.argsort(place)[rows]
            order = np.lexsort((rows, terms))
            vocabulary, sizes = np.unique(terms, return_counts=True)
            columns = {
                "segment": [number],
                "doc_ids": [_shrink(ids.astype("<i8"))],
                "lengths": [_shrink(np.bincount(rows, counts, len(ids)).astype("<u4"))],
                "terms": [_shrink(vocabulary.astype("<u8"))],
                "sizes": [_shrink(sizes.astype("<u4"))],
                "rows": [_shrink(np.diff(rows[order].astype("<u4"), prepend=np.uint32(0)))],
                "counts": [_shrink(counts[order].astype("<u4"))],
            }
            held.clear()
            number, first = number + 1, 0
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for part in slices(batch, "text"):
                rows, terms, counts = term_counts(part["text"])
                held.append((part["doc_id"].to_numpy(), rows + first, terms, counts))
                first += part.num_rows
                if sum(len(parts[2]) for parts in held) >= SEGMENT_POSTINGS:
                    yield segment()
        if held:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(build, _SEGMENT)


def _shrink(values: np.ndarray) -> bytes:
    """Compressed; first bytes of all values come first, then all second ones, as high bytes are mostly 0."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return pa.compress(data, "zstd", asbytes=True) + len(data).to_bytes(8, "little")


def _grow(data: bytes, kind: str | np.dtype) -> np.ndarray:
    size, kind = int.from_bytes(data[-8:], "little"), np.dtype(kind)
    planes = np.frombuffer(pa.decompress(data[:-8], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).reshape(-1)


class Segment:
    """One segment, ready to answer queries."""

    def __init__(self, stored: dict, average_length: float):
        self.doc_ids, lengths = _grow(stored["doc_ids"], "<i8"), _grow(stored["lengths"], "<u4")
        self.terms, self.sizes = _grow(stored["terms"], "<u8"), _grow(stored["sizes"], "<u4").astype(np.int64)
        steps, counts = _grow(stored["rows"], "<u4"), _grow(stored["counts"], "<u4")
        self.rows = np.cumsum(steps, dtype=np.uint32).astype(np.int32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        norms = K1 * (1 - B + B * lengths / max(average_length, 1e-9))
        self.values = counts * (K1 + 1) / (counts + norms[self.rows])
        # The same postings by document, terms in order, and where each document's end.
        by_doc = np.argsort(self.rows, kind="stable")
        self.doc_terms = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.sizes)[by_doc]
        self.doc_values = self.values[by_doc]
        self.asked = np.zeros(len(self.terms))  # the weights of the query at hand
        self.doc_ends = np.cumsum(np.bincount(self.rows, minlength=len(self.doc_ids)))

        frequent = np.flatnonzero(self.sizes > len(self.doc_ids) * FREQUENT_SHARE)
        self.dense_row = np.full(len(self.terms), -1)
        self.dense_row[frequent] = np.arange(len(frequent))
        self.blocks = -(-len(self.doc_ids) // BLOCK_ROWS)
        self.dense = np.zeros((self.blocks, len(frequent), BLOCK_ROWS), np.float32)
        for i, term in enumerate(frequent):
            at = slice(self.starts[term], self.starts[term] + self.sizes[term])
            block, place = np.divmod(self.rows[at], BLOCK_ROWS)
            self.dense[block, i, place] = self.values[at]
        self.block_max = np.ascontiguousarray(self.dense.max(axis=2).T)

    def known(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(term numbers, weights) of the terms that this segment holds."""
        if not len(self.terms):
            return np.zeros(0, int), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        return at[here], weights[here]

    def exact(self, rows: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of the given documents, summed in the order of terms."""
        ends = self.doc_ends[rows]
        sizes = ends - np.where(rows > 0, self.doc_ends[rows - 1], 0)
        until = np.cumsum(sizes)
        postings = np.repeat(ends - until, sizes) + np.arange(until[-1] if len(until) else 0)
        self.asked[at] = weights
        parts = self.asked[self.doc_terms[postings]] * self.doc_values[postings]
        self.asked[at] = 0
        return np.round(np.bincount(np.repeat(np.arange(len(rows)), sizes), parts, len(rows)).astype(float), 6)

    def improve(self, queries: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: np.ndarray) -> None:
        """Enter this segment's documents among the best of each (terms, weights) query.

        ``ids`` and ``best`` have a row per query with its best documents so far and their
        scores, in order; places not taken yet have score 0.
        """
        k = best.shape[1]
        asked = [self.known(*query) for query in queries]
        width = self.blocks * BLOCK_ROWS
        table = np.zeros((len(asked), self.dense.shape[1]), np.float32)
        scores = np.zeros((len(asked), width), np.float32)
        for i, (at, weights) in enumerate(asked):
            dense = self.dense_row[at]
            table[i, dense[dense >= 0]] = weights[dense >= 0]
            rare, sizes = at[dense < 0], self.sizes[at[dense < 0]]
            ends = np.cumsum(sizes)
            postings = np.repeat(self.starts[rare] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
            scores[i] = np.bincount(self.rows[postings], self.values[postings] * np.repeat(weights[dense < 0], sizes), width)
        scores = scores.reshape(len(asked), self.blocks, BLOCK_ROWS)
        bounds = (table @ self.block_max + scores.max(axis=2)) * (1 + SLACK)
        top = best[:, ::-1].astype(np.float32)  # the k-th best comes first
        seen = np.zeros(bounds.shape, bool)
        for block in np.argsort(-bounds.max(axis=0, initial=0)):
            some = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] >= top[:, 0] * (1 - SLACK)))
            if len(some):
                found = scores[some, block] + table[some] @ self.dense[block]
                scores[some, block], seen[some, block] = found, True
                better = some[found.max(axis=1) > top[some, 0]]
                both = np.concatenate([top[better], scores[better, block]], axis=1)
                top[better] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        near = seen[:, :, None] & (scores > 0) & (scores >= top[:, :1, None] * (1 - SLACK))
        for i in np.flatnonzero(near.any(axis=(1, 2))):
            rows = np.flatnonzero(near[i])
            both = np.concatenate([best[i], self.exact(rows, *asked[i])])
            both_ids = np.concatenate([ids[i], self.doc_ids[rows]])
            order = np.lexsort((both_ids, -both))[:k]
            ids[i], best[i] = both_ids[order], both[order]


_PAIR = np.dtype([("term", "<u8"), ("weight", "<f8")])


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries with their terms as a few compressed rows; a term's weight is written once for all."""
    for batch in batches:
        lists = batch["terms"]
        pairs = np.empty(len(lists.flatten()), _PAIR)
        pairs["term"] = lists.flatten().field("term").to_numpy().view(np.uint64)
        pairs["weight"] = lists.flatten().field("weight").to_numpy()
        distinct, codes = np.unique(pairs, return_inverse=True)
        sizes = np.diff(lists.offsets.to_numpy())
        columns = {"ids": batch["query_id"].to_numpy(), "sizes": sizes.astype("<i8"), "pairs": distinct, "codes": codes.astype("<u4")}
        yield pa.RecordBatch.from_pydict({name: [_shrink(data)] for name, data in columns.items()})


def unbundle(stored: dict) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """(query ids, their terms and weights)."""
    pairs = _grow(stored["pairs"], _PAIR)[_grow(stored["codes"], "<u4")]
    edges = np.cumsum(_grow(stored["sizes"], "<i8"))[:-1]
    return _grow(stored["ids"], "<i8"), list(zip(np.split(pairs["term"], edges), np.split(pairs["weight"], edges)))


def query_weights(queries: DataFrame, segments: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, terms): the terms with their weights, from document frequencies over all segments."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, sizes in zip(batch["terms"].to_pylist(), batch["sizes"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_grow(terms, "<u8").view(np.int64)), pa.array(_grow(sizes, "<u4").astype(np.int64))], ["term", "found"]
                )

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, terms, counts = term_counts(part["text"])
                ids = part["query_id"].to_numpy()[rows]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(terms.view(np.int64)), pa.array(counts)], ["query_id", "term", "n"])

    asked = queries.mapInArrow(terms_of, "query_id bigint, term bigint, n bigint")
    found = segments.select("terms", "sizes").mapInArrow(frequencies, "term bigint, found bigint")
    found = found.groupBy("term").agg(F.sum("found").alias("found"))
    rarity = F.log(1 + (F.lit(n_docs) - F.col("found") + 0.5) / (F.col("found") + 0.5))
    weighted = asked.join(found, "term").select("query_id", F.struct("term", (F.col("n") * rarity).alias("weight")).alias("term"))
    return weighted.groupBy("query_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the k best documents for each (query_id, text) row."""
    segments = reliable_checkpoint(build_segments(docs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["lengths"]:
                lengths = _grow(data.as_py(), "<u4")
                yield pa.RecordBatch.from_pydict({"docs": [len(lengths)], "words": [int(lengths.sum())]})

    measured = segments.select("lengths").mapInArrow(measure, "docs bigint, words bigint")
    totals = measured.agg(F.sum("docs"), F.sum("words"), F.count("*")).first()
    n_docs, average = totals[0] or 0, (totals[1] or 0) / max(totals[0] or 1, 1)
    asked = queries.select(F.col("query_id").cast("bigint").alias("query_id"), F.col("text").cast("string").alias("text"))
    weights = query_weights(asked, segments, n_docs)
    bundles = reliable_checkpoint(weights.mapInArrow(bundle, "ids binary, sizes binary, pairs binary, codes binary"))
    groups = -(-queries.count() // QUERY_GROUP) or 1
    shelves = max(min(SHELVES, totals[2]), -(-totals[2] // SHELF_SEGMENTS), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers a group of queries from one shelf; the queries come before the segments."""
        held: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                stored = {name: batch[name][i].as_py() for name in batch.schema.names}
                if stored["segment"] is None:
                    numbers, wanted = unbundle(stored)
                    held.append((numbers, wanted, np.zeros((len(numbers), k), np.int64), np.zeros((len(numbers), k))))
                elif held:
                    segment = Segment(stored, average)
                    for _, wanted, ids, best in held:
                        for start in range(0, len(wanted), QUERIES_AT_ONCE):
                            some = slice(start, start + QUERIES_AT_ONCE)
                            segment.improve(wanted[some], ids[some], best[some])
        for numbers, _, ids, best in held:
            query, place = np.nonzero(best > 0)
            columns = {"query_id": numbers[query], "doc_id": ids[query, place], "score": best[query, place]}
            yield pa.RecordBatch.from_pydict(columns)

    # A shelf's segments go to every group of queries, and a bundle of queries to every shelf.
    shelf = (F.shiftright("segment", 32) + F.col("segment").bitwiseAND(F.lit((1 << 32) - 1))) % shelves
    group = F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")
    dealt = (
        segments.withColumn("shelf", shelf.cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .unionByName(
            bundles.withColumn("group", group).withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1)))),
            allowMissingColumns=True,
        )
        .repartitionById(groups * shelves, F.col("group") * shelves + F.col("shelf"))
        .sortWithinPartitions(F.col("segment").asc_nulls_first())
        .drop("group", "shelf")
    )
    found = dealt.mapInArrow(search, "query_id bigint, doc_id bigint, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
