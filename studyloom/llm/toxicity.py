"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's lower-case words and their first letters, each counted once and hashed
into a fixed number of features.  A factorization machine (Rendle, "Factorization
machines", 2010) adds to the linear weights an interaction weight for each pair of terms,
the product of two short vectors, so that words which are harmless alone can count
together.

The machine is fitted in one task on a sample of labelled rows of at most about
``SAMPLE_ROWS``; scoring reads every text whole.

Defined results: NULL and empty texts get the score of a text without terms; rows whose
label is NULL teach nothing; without any labelled row every score is 0.5; equal texts get
equal scores; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import coded_words, slices

FEATURES = 1 << 18
FACTORS = 4
PREFIXES = (4, 5)
SAMPLE_ROWS = 20_000
LEAST_SURPRISE = 4.0  # standard errors between a term's toxic rows and its expected ones
PAIR_TERMS = 1_000  # the most frequent terms, whose pairs are looked at too
LEAST_PAIR_SURPRISE = 7.0  # the same for a pair; more, as there are millions of pairs
LEAST_STEPS = 1500
BATCH_ROWS = 256
SLICE_BYTES = 2_000_000
REMEMBERED_WORDS = 1 << 16


@lru_cache(REMEMBERED_WORDS)
def term_features(word: str) -> tuple[int, ...]:
    """Feature numbers of a word: itself without outer punctuation, and its first letters."""
    plain = word.lower().strip(".,;:!?\"'()[]{}|*#%&$-_\t\r")
    if not plain:
        return ()
    terms = [plain + "$", *(plain[:n] for n in PREFIXES if len(plain) >= n)]
    return tuple(zlib.crc32(term.encode("utf-8", "surrogatepass")) % FEATURES for term in terms)


def text_features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers of all texts on end, number of features of each text).

    ``used`` tells for each feature whether to return it; without it all are returned.
    """
    distinct, codes, counts = coded_words(texts)
    known = [term_features(word) for word in distinct]
    width = max(map(len, known), default=0)
    table = np.full((len(known), max(width, 1)), -1, np.int64)
    for i, features in enumerate(known):
        table[i, : len(features)] = features
    if used is not None:
        table[~used[table]] = -1
    some = (table >= 0).any(axis=1)[codes]
    rows, codes = np.repeat(np.arange(len(counts)), counts)[some], codes[some]
    once = np.unique(rows * len(known) + codes)  # each distinct word of a text once
    rows, codes = np.divmod(once, max(len(known), 1))
    pairs = rows[:, None] * FEATURES + table[codes]
    pairs = np.unique(pairs[table[codes] >= 0])
    return pairs % FEATURES, np.bincount(pairs // FEATURES, minlength=len(counts))


def telling_in_pairs(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Frequent terms that make rows toxic, or harmless, together with another but not by adding up.

    ``rows`` has each feature's row in ascending order, ``share`` is the toxic share of all rows.
    """
    total = np.bincount(features, minlength=FEATURES)
    common = np.argsort(-total, kind="stable")[:PAIR_TERMS]
    common = common[total[common] > 0]
    number = np.full(FEATURES, -1)
    number[common] = np.arange(len(common))
    rows, columns = rows[number[features] >= 0], number[features[number[features] >= 0]]
    both = np.zeros((len(common), len(common)), np.float32)
    toxic = np.zeros_like(both)
    for start in range(0, len(labels), 2000):
        some = slice(*np.searchsorted(rows, [start, start + 2000]))
        block = np.zeros((min(2000, len(labels) - start), len(common)), np.float32)
        block[rows[some] - start, columns[some]] = 1
        both += block.T @ block
        toxic += (block * labels[start : start + 2000, None].astype(np.float32)).T @ block
    rate = toxic.diagonal() / both.diagonal()
    expected = np.clip(rate[:, None] + rate - share, 0, 1)
    surprise = np.abs(toxic - expected * both) / np.sqrt(np.maximum(expected * (1 - expected), share * (1 - share)) * both + 0.25)
    np.fill_diagonal(surprise, 0)
    return common[(surprise >= LEAST_PAIR_SURPRISE).any(axis=1)]


class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over term pairs of their vectors' product)."""

    def __init__(self, bias: float, table: np.ndarray):
        self.bias, self.table = bias, table  # table: a linear weight and the factors per feature

    def margins(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(sizes)), sizes)
        picked = self.table[features].astype(np.float64)
        sums = np.stack([np.bincount(rows, column, len(sizes)) for column in picked.T], axis=1)
        squares = np.bincount(rows, (picked[:, 1:] ** 2).sum(axis=1), len(sizes))
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)

    @classmethod
    def fit(cls, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Minimize the log loss with Adam over mini-batches of rows.

        Only terms that occur in toxic or in other rows clearly more often than chance,
        alone or in a pair, take part; the rest would add noise that grows with a text's
        length.
        """
        if not len(labels):
            return cls(0.0, np.zeros((FEATURES, 1 + FACTORS), np.float32))
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        total = np.bincount(features, minlength=FEATURES)
        toxic = np.bincount(features, labels[rows], FEATURES)
        surprise = np.abs(toxic - share * total) / np.sqrt(share * (1 - share) * total + 0.25)
        telling = surprise >= LEAST_SURPRISE
        telling[telling_in_pairs(features, rows, labels, share)] = True
        chosen = np.flatnonzero(telling)
        number = np.full(FEATURES, -1)
        number[chosen] = np.arange(len(chosen))
        keep = telling[features]
        rows = rows[keep]
        features = number[features[keep]]
        begin = np.searchsorted(rows, np.arange(len(sizes) + 1))
        random = np.random.default_rng(0)
        table = random.normal(0, 0.01, (len(chosen), 1 + FACTORS))
        table[:, 0] = 0
        machine = cls(float(np.log(share / (1 - share))), table)
        first, second, step = np.zeros_like(table), np.zeros_like(table), 0
        while step < LEAST_STEPS:
            order = random.permutation(len(labels))
            for start in range(0, len(order), BATCH_ROWS):
                batch = order[start : start + BATCH_ROWS]
                parts = [features[begin[i] : begin[i + 1]] for i in batch]
                used, own = np.concatenate(parts), np.repeat(np.arange(len(batch)), list(map(len, parts)))
                margins = machine.margins(used, np.array(list(map(len, parts))))
                error = 1 / (1 + np.exp(-np.clip(margins, -500, 500))) - labels[batch]
                picked = table[used]
                sums = np.stack([np.bincount(own, column, len(batch)) for column in picked.T[1:]], axis=1)
                slope = np.column_stack([error[own], error[own, None] * (sums[own] - picked[:, 1:])]) / len(batch)
                sums = np.stack([np.bincount(used, column, len(table)) for column in slope.T], axis=1)
                gradient = sums + 1e-5 * table
                step += 1
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                table -= rate * first / (np.sqrt(second) + 1e-8)
        full = np.zeros((FEATURES, 1 + FACTORS), np.float32)
        full[chosen] = table
        return cls(machine.bias, full)


def learn(labelled: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit the machine on (doc_id, text, ``label``) rows, about ``sample_rows`` at most."""
    rows = labelled.where(F.col(label).isNotNull()).select("doc_id", "text", F.col(label).cast("double").alias("label"))
    share = min(1.0, sample_rows / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                features, sizes = text_features(part["text"])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), features.astype(np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, part["label"]], ["doc_id", "features", "label"])

    kinds = {"doc_id": pa.int64(), "features": pa.list_(pa.int32()), "label": pa.float64()}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema(kinds)).sort_by("doc_id")  # the same model each time
        lists = table["features"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        machine = FactorizationMachine.fit(lists.flatten().to_numpy().astype(np.int64), sizes, table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"bias": [machine.bias], "weights": [machine.table.tobytes()]})

    features = sample.select(F.col("doc_id").cast("bigint"), "text", "label").mapInArrow(
        featurize, "doc_id bigint, features array<int>, label double"
    )
    fitted = features.repartition(1).mapInArrow(fit, "bias double, weights binary").first()
    return FactorizationMachine(fitted["bias"], np.frombuffer(fitted["weights"], np.float32).reshape(FEATURES, -1))


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) with the likelihood from 0 to 1 that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.bias, machine.table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shared.value)
        used = machine.table.any(axis=1)  # the others add nothing to a score
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                margins = machine.margins(*text_features(part["text"], used))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))], ["doc_id", "score"]
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double")
