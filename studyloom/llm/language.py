"""Language identification: known words first, then ever shorter character n-grams.

A known word scores each language by the logarithm of the word's frequency there.  A word
that the model has not seen falls back to its character n-grams: the longest length of
which any n-gram is known gives the score.  A text's language is the one with the largest
sum over its words.

Counts come from a sample of about ``SAMPLE_ROWS`` labelled texts at most, read whole, of
which each language has an equal share or all its texts.  The model keeps the
``MODEL_GRAMS`` words and n-grams most frequent within any language, which bounds its size
and leaves rare languages as many as common ones.

Defined results: NULL texts and texts without letters are ``und`` with score 0; so is
every text when no row is labelled; equal texts get equal results; of equally likely
languages the first by name is given; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import coded_words, slices

SAMPLE_ROWS = 5_000
MODEL_GRAMS = 100_000
LONGEST_GRAM = 5
UNKNOWN = "und"
MEMO_WORDS = 1_000_000
_FLUSH_GRAMS = 300_000
_LETTERS = regex.compile(r"\p{L}+")


def grams(word: str, length: int) -> list[str]:
    """The word's n-grams of one length, with its edges marked; length 0 is the word itself."""
    if not length:
        return [word]
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies by language: ``rows`` maps the grams of each length to rows of ``logs``."""

    def __init__(self, languages: list[str], rows: list[dict[str, int]], logs: np.ndarray):
        self.languages, self.rows, self.logs = languages, rows, logs
        self.memo: dict[str, int] = {}  # word to its row in scores
        self.scores = np.zeros((0, len(languages)))

    def _known_rows(self, run: str) -> list[int]:
        for length in (0, *range(LONGEST_GRAM, 0, -1)):
            rows = self.rows[length]
            known = [rows[gram] for gram in grams(run, length) if gram in rows]
            if known:
                return known
        return []

    def _learn(self, words: list[str]) -> None:
        """Score new words: the sum over their letter runs, each the mean over its grams.

        A word without letters gets NaN.
        """
        owners, rows, shares, silent = [], [], [], []
        for i, word in enumerate(words):
            word = word.lower()
            runs = (word,) if word.isalpha() else _LETTERS.findall(word)
            if not runs:
                silent.append(i)
            for run in runs:
                known = self._known_rows(run)
                owners += [i] * len(known)
                rows += known
                shares += [1 / len(known)] * len(known) if known else []
        picked = self.logs[rows] * np.array(shares)[:, None] if rows else np.zeros((0, len(self.languages)))
        scores = np.stack([np.bincount(owners, column, len(words)) for column in picked.T], axis=1).astype(float)
        scores[silent] = np.nan
        self.memo.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, scores])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, share of its likelihood) of each text."""
        distinct, codes, counts = coded_words(texts)
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
            self.scores = self.scores[:0]
        self._learn([word for word in distinct if word not in self.memo])
        scores = self.scores[[self.memo[word] for word in distinct]][codes]
        rows = np.repeat(np.arange(len(counts)), counts)
        lettered = ~np.isnan(scores[:, 0])
        some = np.bincount(rows[lettered], minlength=len(counts)) > 0
        totals = np.stack([np.bincount(rows[lettered], column, len(counts)) for column in scores[lettered].T], axis=1)
        likelihood = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        share = np.where(some, 1 / likelihood.sum(axis=1), 0.0)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, some)], share


def learn(
    labelled: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS, model_grams: int = MODEL_GRAMS
) -> LanguageModel:
    """Learn from (doc_id, text, ``label``) rows, about ``sample_rows`` at most."""
    rows = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    rows = rows.select("doc_id", "text", F.col(label).cast("string").alias("language"))
    sizes = rows.groupBy("language").agg(F.count("*").alias("rows"), F.sum(F.length("text")).alias("chars")).collect()
    if not sizes:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)], np.zeros((0, 0)))
    shares = {row["language"]: min(1.0, sample_rows / len(sizes) / row["rows"]) for row in sizes}
    sampled = F.create_map(*(F.lit(part) for language, share in shares.items() for part in (language, int(share * (1 << 20)))))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < sampled[F.col("language")])
    weights = {row["language"]: 1 / max(row["chars"] * shares[row["language"]], 1.0) for row in sizes}
    weight = F.create_map(*(F.lit(part) for language, each in weights.items() for part in (language, each)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            keys = list(seen)
            columns = {"language": [k[0] for k in keys], "length": [k[1] for k in keys], "gram": [k[2] for k in keys]}
            batch = pa.RecordBatch.from_pydict(
                columns | {"n": list(seen.values())},
                pa.schema({"language": pa.string(), "length": pa.int32(), "gram": pa.string(), "n": pa.int64()}),
            )
            seen.clear()
            return batch

        for batch in batches:
            runs: Counter = Counter()
            for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
                runs.update((language, run) for run in _LETTERS.findall(text.lower()))
            for (language, run), n in runs.items():
                for length in range(LONGEST_GRAM + 1):
                    for gram in grams(run, length):
                        seen[language, length, gram] += n
                if len(seen) > _FLUSH_GRAMS:
                    yield flush()
        yield flush()

    counted = sample.select("text", "language").mapInArrow(count, "language string, length int, gram string, n bigint")
    by_gram = (
        counted.groupBy("length", "gram", "language")
        .agg(F.sum("n").alias("n"))
        .groupBy("length", "gram")
        .agg(F.max(F.col("n") * weight[F.col("language")]).alias("share"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("by_language"))
    )
    frequent = by_gram.orderBy(F.desc("share"), "length", "gram").limit(model_grams).collect()
    languages = sorted({language for row in frequent for language in row["by_language"]})
    column = {language: i for i, language in enumerate(languages)}
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    counts = np.full((len(frequent), len(languages)), 0.1)
    for i, row in enumerate(frequent):
        rows[row["length"]][row["gram"]] = i
        for language, n in row["by_language"].items():
            counts[i, column[language]] += n
    logs = np.zeros(counts.shape)
    for own in (list(of_length.values()) for of_length in rows if of_length):
        logs[own] = np.log(counts[own] / counts[own].sum(axis=0))
    return LanguageModel(languages, rows, logs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, language, score) for every text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.rows, model.logs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                languages, shares = model.predict(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(languages, pa.string()), pa.array(shares)], ["doc_id", "language", "score"]
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, language string, score double")
