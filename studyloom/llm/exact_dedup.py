"""Exact deduplication through a minimal perfect hash over digests seen before.

The history holds one record per distinct digest: the digest, the document that stays
and the size of its group.  It is dealt into shards, and each shard becomes a minimal
perfect hash (Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets", 2017) whose slots hold the full digests and winner locators.  Documents look their
digest up; the slot's bytes decide whether they are members.  Documents whose digest the
history lacks are grouped among themselves.  Without a given history, the digests that
occur more than once in the table itself are the history.

Balance: digests spread evenly over shards.  A digest held by more than a thousandth of
all documents stands in every shard, and its documents are dealt over all of them, so no
group of copies meets in one task.

Defined results: NULL text counts as empty, and all empty texts are one group; of equal
texts the longest original stays, then the smallest doc_id; rows that repeat a doc_id are
kept or dropped together; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

WHITE_SPACE = " \t\n\x0b\f\r"
SHARD_ROWS = 200_000
HOT_SHARE = 1000

_INDEX = "shard int, sizes array<bigint>, bits binary, digests binary, keep_ids array<bigint>, group_sizes array<bigint>"
_FOUND = "doc_id bigint, digest binary, n_chars int, keep_id bigint, group_size bigint"


class PerfectHash:
    """Maps n distinct digests of 32 bytes to the slots 0 .. n-1.

    Level by level, each digest left picks one bit of a table twice as large as their
    number; digests alone on their bit are placed, the others go on to the next level.
    A digest's slot is the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.ranks = np.cumsum(bits) - 1

    @staticmethod
    def _position(words: np.ndarray, level: int, size: int) -> np.ndarray:
        factor = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = words[:, level % 4] + factor * (words[:, (level + 1) % 4] | np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        sizes, tables = [], []
        while len(words):
            sizes.append(2 * len(words) + 1)
            at = cls._position(words, len(sizes) - 1, sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            tables.append(alone)
            words = words[~alone[at]]
        return cls(sizes, np.concatenate(tables) if tables else np.zeros(0, bool))

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest; for a digest that is no member any slot, or -1."""
        found, left, offset = np.full(len(words), -1), np.arange(len(words)), 0
        for level, size in enumerate(self.sizes):
            at = offset + self._position(words[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self.ranks[at[hit]]
            left, offset = left[~hit], offset + size
        return found


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, 4)


def _build_shard(key: tuple, members: pa.Table) -> pa.Table:
    words = _words(members["digest"])
    table = PerfectHash.build(words)
    order = np.argsort(table.slots(words))
    columns = {
        "shard": pa.array([key[0].as_py()], pa.int32()),
        "sizes": [table.sizes],
        "bits": [np.packbits(table.bits).tobytes()],
        "digests": [words[order].tobytes()],
        "keep_ids": [members["keep_id"].to_numpy()[order]],
        "group_sizes": [members["group_size"].to_numpy()[order]],
    }
    return pa.table(columns)


def _look_up(docs: pa.Table, index: pa.Table) -> pa.Table:
    """Adds the winner and group size of each document that the shard's slots hold."""
    looked_up = docs.select(["doc_id", "digest", "n_chars"])
    if not index.num_rows or not docs.num_rows:
        nothing = pa.nulls(docs.num_rows, pa.int64())
        return looked_up.append_column("keep_id", nothing).append_column("group_size", nothing)
    shard = index.to_pylist()[0]
    n_bits = sum(shard["sizes"])
    table = PerfectHash(shard["sizes"], np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=n_bits).astype(bool))
    slot_words = np.frombuffer(shard["digests"], dtype="<u8").reshape(-1, 4)
    words = _words(docs["digest"])
    slot = table.slots(words)
    absent = (slot < 0) | (slot_words[slot] != words).any(axis=1)
    keep, size = np.array(shard["keep_ids"])[slot], np.array(shard["group_sizes"])[slot]
    looked_up = looked_up.append_column("keep_id", pa.array(keep, pa.int64(), mask=absent))
    return looked_up.append_column("group_size", pa.array(size, pa.int64(), mask=absent))


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_chars): SHA-256 of each text without its white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
    )


def digest_groups(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of each distinct digest; partly summed before the shuffle."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").alias("id")))
    return digests.groupBy("digest").agg(best["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    ``history`` has the columns of ``digest_groups``, from earlier deliveries; a document
    that repeats one of its digests goes, whatever its length.
    """
    spark = docs.sparkSession
    digests = reliable_checkpoint(text_digests(docs))
    n_docs = digests.count()
    if history is None:
        history = digest_groups(digests).where("group_size > 1")
    history = reliable_checkpoint(history.select("digest", "keep_id", "group_size"))
    n_rows = n_docs + history.count()
    n_shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // SHARD_ROWS))

    # At most HOT_SHARE digests can each hold more than that share of the documents.
    hot = digests.groupBy("digest").count().where(F.col("count") > max(1, n_docs // HOT_SHARE)).select("digest")
    hot = F.broadcast(reliable_checkpoint(hot).withColumn("hot", F.lit(True)))
    own_shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    everywhere = F.sequence(F.lit(0), F.lit(n_shards - 1))
    members = history.join(hot, "digest", "left").withColumn(
        "shard", F.explode(F.when(F.col("hot"), everywhere).otherwise(F.array(own_shard)))
    )
    index = members.groupBy("shard").applyInArrow(_build_shard, _INDEX)
    dealt = digests.join(hot, "digest", "left").withColumn(
        "shard", F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")).otherwise(own_shard)
    )
    found = dealt.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_look_up, _FOUND)
    found = reliable_checkpoint(found)

    strangers = found.where(F.col("keep_id").isNull()).select("doc_id", "digest", "n_chars")
    grouped = strangers.select("doc_id", "digest").join(digest_groups(strangers), "digest")
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    return (
        found.where(F.col("keep_id").isNotNull()).select(columns).unionByName(grouped.select(columns))
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
