"""Previous and next rows within a key's ordered sequence, without putting a whole key
into one task.

A window partitioned by the key alone sends every row of a key to one task, which
stalls when one key holds a large share of the rows.  Here each key is split into
buckets (for example the day of an event): previous and next rows come from a window
over (key, bucket), and the rows at bucket edges take their neighbour from a small
table with one row per (key, bucket) -- its first and last rows, found by map-side
combined ``min_by``/``max_by`` aggregation -- ordered within each key by bucket.  That
table has as many rows per key as the key has buckets, bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def with_neighbours(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: list[str],
    carry: list[str],
) -> DataFrame:
    """``df`` with ``prev_<c>`` and ``next_<c>`` for every ``c`` in ``order + carry``, and
    ``has_prev`` / ``has_next``, following the order of ``order`` within each ``key``.

    ``bucket`` must be a non-decreasing function of the order (for example the date of
    an order timestamp).
    """
    df = reliable_checkpoint(df)  # read twice below
    cols = list(dict.fromkeys([*order, *carry]))
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    position = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in cols])
    rows = (
        rows.withColumn("_lag", F.lag(payload).over(inner))
        .withColumn("_lead", F.lead(payload).over(inner))
        .withColumn("_first_in_bucket", F.row_number().over(inner) == 1)
        .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(inner).isNull())
    )
    edges = df.withColumn("_bucket", bucket).groupBy(key, "_bucket").agg(
        F.min_by(payload, position).alias("_first"), F.max_by(payload, position).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.select(
        key,
        "_bucket",
        F.lag("_last").over(across).alias("_prev_bucket_last"),
        F.lead("_first").over(across).alias("_next_bucket_first"),
    )
    joined = rows.join(edges, [key, "_bucket"])
    prev = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")).otherwise(F.col("_lag"))
    nxt = F.when(F.col("_last_in_bucket"), F.col("_next_bucket_first")).otherwise(F.col("_lead"))
    out = joined.withColumn("_prev", prev).withColumn("_next", nxt)
    out = out.select(
        *df.columns,
        F.col("_prev").isNotNull().alias("has_prev"),
        F.col("_next").isNotNull().alias("has_next"),
        *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in cols],
        *[F.col(f"_next.{c}").alias(f"next_{c}") for c in cols],
    )
    return out
