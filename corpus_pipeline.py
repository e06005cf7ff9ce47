"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads what the one before kept and writes its own result.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm import exact_dedup, packing, pseudonyms, queries, simhash, toxicity
from studyloom.session import new_run_id, shared_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those in ``dropped``, whose ids are usually few enough to travel."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = toxicity.score(docs, queries.toxicity_model(spark, sf_dir))
    return _without(docs, scores.where(F.col("score") >= queries.TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.deduplicate(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    found = simhash.near_duplicates(docs, words_per_shingle=4, radius=4)
    return _without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymize(docs, queries.PSEUDONYM_KEY).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenized documents' pieces in training sequences, ids included."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-pipeline-{new_run_id()}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
