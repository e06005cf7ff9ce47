"""The corpus operators applied to whole tables.

Each function takes a session and the folder of input tables (``<folder>/<table>.parquet``)
and returns one row per document, page, piece or match.  ``format_conversations`` takes
the table of conversations itself.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_pairs,
    chat,
    exact_dedup,
    extraction,
    language,
    packing,
    pieces,
    pseudonyms,
    search,
    simhash,
    strata,
    toxicity,
    whitening,
)

# A key of your own keeps pseudonyms equal between runs; without one each process makes its own secret.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
HOLD_OUT_FOLDS = 5
TOXIC_FROM = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document belongs to the fifth that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_FOLDS == 0


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Training texts of conversations in any known layout, described by digests read back from them."""
    turns = chat.turns_of_table(conversations, "conv_id")
    parsed = chat.read_back(chat.format_turns(turns, "conv_id"), "conv_id")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained_texts", "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "formatted",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all with the same text but for white space."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=4, radius=4)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    packed = packing.pack(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with format-preserving pseudonyms for personal data, and their number."""
    return pseudonyms.pseudonymize(_table(spark, folder, "documents"), PSEUDONYM_KEY)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labels of the documents not held out."""
    documents = _table(spark, folder, "documents")
    model = language.learn(documents.where(~held_out()), "lang")
    found = language.identify(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = extraction.extract(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every fiftieth document's text."""
    documents = _table(spark, folder, "documents")
    asked = documents.where(F.col("doc_id") % 50 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.top_k(documents, asked, k=10)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """Learned from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.learn(texts.join(labels, "doc_id"), "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scores = toxicity.score(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and a digest of the text decoded from them."""
    model = _vocabulary("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", F.sha2("text", 256).alias("text_sha256")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item's text, to look for leaked passages."""
    return strata.top_k(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to sixteen uncorrelated components of unit variance for each embedding, one row each."""
    rows = _table(spark, folder, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("x"))
    whitened = whitening.whiten(rows)
    entries = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")
    return whitened.select("vec_id", "n", "deviation", "identity_error", entries).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("entry.whitened").alias("whitened"),
        F.col("entry.explained").alias("explained"),
        "identity_error",
    )


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), ranks), ranks)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.encode(listed, "utf-8"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
