"""Similarity join on token sets: every pair above a Jaccard threshold, exactly.

Two sets can only be that similar if few tokens of either are missing from the other, so
they share one of their rarest tokens (Bayardo, Ma and Srikant, "Scaling up all pairs
similarity search", 2007).  Sets are joined on such tokens while these are rare.  A common
token, such as a piece of a title template, would bring together ever more sets as the data
grows.  Sets that share only common tokens are therefore joined on combinations of them.
Identical sets are grouped first and joined once.

Tokens are compared by their 64-bit hashes, which keeps sets small when they are moved.
"""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

# A token in at most this many distinct sets is rare enough to join sets on it alone.
RARE = 100

# Longer combinations are more selective; a set has at most about this many for one size of partner.
MOST_COMBINATIONS = 100


def with_word_shingles(df: DataFrame, text: Column, out: str, size: int = 3) -> DataFrame:
    """``df`` with ``out``: the distinct runs of ``size`` consecutive words of ``text``
    (split at spaces), or the word set itself when the text has fewer words.

    The word array is materialized as its own column first: a lambda that referred to
    the text expression would re-evaluate it for every element.
    """
    words = df.withColumn("_words", F.filter(F.split(text, " "), lambda w: w != ""))
    n = F.size("_words")
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(F.col("_words"), i, size), " "),
    )
    return words.withColumn(out, F.array_distinct(F.when(n < size, F.col("_words")).otherwise(grams))).drop("_words")


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).cast("double")


def _least_shared(a: int, b: int, threshold: float) -> int:
    """How many tokens sets of ``a`` and ``b`` tokens must share to be similar."""
    return math.ceil((a + b) * threshold / (1 + threshold) - 1e-9)


def _taken_together(missing: int, shared: int) -> int:
    """How many tokens one combination holds: as many as keep the combinations of a set few."""
    size = 1
    while size < shared and math.comb(missing + size + 1, missing) <= MOST_COMBINATIONS:
        size += 1
    return size


def _common_combinations(threshold: float):
    """Combinations of common tokens, of which similar sets without a rare token in common share one.

    Each of a set's rare tokens is then missing from the other set, which leaves few other
    tokens to miss.  The first ``size`` shared tokens lie among the first ``size`` plus that
    many, so all choices among these are tried, for each size the other set may have.
    """

    names = ["_gid", "_mark", "_smaller"]
    types = [pa.int64(), pa.int64(), pa.bool_()]

    def combine(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                gid, n, rare, tokens = row["_gid"], row["_n"], row["_rare"], row["_common"]
                for other in range(math.ceil(n * threshold - 1e-9), math.floor(n / threshold + 1e-9) + 1):
                    shared = _least_shared(n, other, threshold)
                    spare = n - shared - rare
                    sizes = (min(n, other), max(n, other))
                    if spare < 0 or shared == sizes[1]:  # too much is missing, or only equal sets would do
                        continue
                    size = _taken_together(sizes[1] - shared, shared)
                    for chosen in itertools.combinations(tokens[: spare + size], size):
                        mark = hash(sizes + chosen)
                        if n <= other:
                            found.append((gid, mark, True))
                        if n >= other:
                            found.append((gid, mark, False))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return combine


def _candidates(groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs (_gid < _gid2) of distinct sets among which are all similar ones."""
    tokens = groups.select("_gid", F.size("_set").alias("_n"), F.explode("_set").alias("_t"))
    # A token of one set only is missing from every other set: it is counted, not moved.
    repeated = tokens.groupBy("_t").agg(F.count(F.lit(1)).alias("_f")).where(F.col("_f") > 1)
    most_missing = F.col("_n") - F.ceil(F.col("_n") * threshold - 1e-9)
    ordered = reliable_checkpoint(
        tokens.join(repeated, "_t")
        .groupBy("_gid", "_n")
        .agg(F.array_sort(F.collect_list(F.struct("_f", "_t"))).alias("_tokens"))
        .withColumn("_single", F.col("_n") - F.size("_tokens"))
        .where(F.col("_single") <= most_missing)
    )

    rare = (
        ordered.select("_gid", "_n", "_single", F.posexplode("_tokens").alias("_pos", "_token"))
        .withColumn("_at", F.col("_single") + F.col("_pos") + 1)
        .where((F.col("_token._f") <= RARE) & (F.col("_at") <= most_missing + 1))
        .select(F.col("_token._t").alias("_t"), "_gid", "_n", "_at")
    )
    other = rare.select("_t", *[F.col(c).alias(f"{c}2") for c in ("_gid", "_n", "_at")])
    # Seen from the first token that both share, only later tokens can be shared too.
    most_shared = 1 + F.least(F.col("_n") - F.col("_at"), F.col("_n2") - F.col("_at2"))
    by_rare = (
        rare.join(other, "_t")
        .where(F.col("_gid") < F.col("_gid2"))
        .where(most_shared >= (F.col("_n") + F.col("_n2")) * (threshold / (1 + threshold)) - 1e-9)
        .select("_gid", "_gid2")
    )

    common = F.filter("_tokens", lambda t: t["_f"] > RARE)
    marks = reliable_checkpoint(
        ordered.select("_gid", "_n", common["_t"].alias("_common"))
        .withColumn("_rare", F.col("_n") - F.size("_common"))
        .where(F.col("_rare") <= most_missing)
        .mapInArrow(_common_combinations(threshold), "_gid long, _mark long, _smaller boolean")
    )
    smaller = marks.where("_smaller").select("_mark", F.col("_gid").alias("_s"))
    larger = marks.where("NOT _smaller").select("_mark", F.col("_gid").alias("_l"))
    by_common = (
        smaller.join(larger, "_mark")
        .where(F.col("_s") != F.col("_l"))
        .select(F.least("_s", "_l").alias("_gid"), F.greatest("_s", "_l").alias("_gid2"))
    )
    return by_rare.unionByName(by_common).distinct()


def similar_pairs(
    items: DataFrame,
    id_col: str,
    set_col: str,
    threshold: float,
) -> DataFrame:
    """Pairs (id_a < id_b) whose token sets have Jaccard similarity >= ``threshold``.

    Returns id_a, id_b and the exact jaccard.
    """
    hashed = F.transform(F.array_distinct(set_col), lambda t: F.xxhash64(t))
    # Each set is used several times below; materialize it once in the shared folder.
    # Empty sets leave after that: a filter before would build every set twice.
    sets = reliable_checkpoint(items.select(id_col, F.array_sort(hashed).alias("_set"))).where(F.size("_set") > 0)
    groups = reliable_checkpoint(sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_items")))
    groups = groups.withColumn("_gid", F.monotonically_increasing_id())

    set_of = groups.select("_gid", "_set")
    across = (
        _candidates(groups, threshold)
        .join(set_of, "_gid")
        .join(set_of.select(F.col("_gid").alias("_gid2"), F.col("_set").alias("_set2")), "_gid2")
        .select("_set", "_set2", jaccard(F.col("_set"), F.col("_set2")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    within = groups.where(F.col("_items") > 1).select("_set", F.col("_set").alias("_set2"), F.lit(1.0).alias("jaccard"))
    similar = reliable_checkpoint(across.unionByName(within))
    # Expand sets back to items, of which only those with a partner are needed.
    matched = similar.select("_set").union(similar.select("_set2")).distinct()
    members = reliable_checkpoint(sets.join(matched, "_set", "left_semi"))
    a = members.select("_set", F.col(id_col).alias("_a"))
    b = members.select(F.col("_set").alias("_set2"), F.col(id_col).alias("_b"))
    return (
        similar.join(a, "_set")
        .join(b, "_set2")
        .where((F.col("_set") != F.col("_set2")) | (F.col("_a") < F.col("_b")))
        .select(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"), "jaccard")
    )
