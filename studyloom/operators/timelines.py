"""Running values along a key's timeline, without putting a whole key into one task.

A window over a key alone sends all its rows to one task.  Here a timeline is cut into
buckets, such as days or months.  A window runs within each bucket, and a second one over a
table with one row per key and bucket brings in what came before the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before(df: DataFrame, key: str, total: Column, combine) -> DataFrame:
    """(key, _bucket, _before): the combined totals of a key's earlier buckets."""
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(key, "_bucket").agg(total.alias("_total"))
    return totals.select(key, "_bucket", combine("_total").over(earlier).alias("_before"))


def running_sum(df: DataFrame, key: str, at: str, value: str, bucket: Column, out: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the key's rows up to and including the time ``at``."""
    rows = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_within", F.sum(value).over(within))
    before = _before(df.withColumn("_bucket", bucket), key, F.sum(value), F.sum)
    total = F.col("_within") + F.coalesce("_before", F.lit(0))
    return rows.join(before, [key, "_bucket"]).select(*df.columns, total.alias(out))


def latest_before(events: DataFrame, states: DataFrame, key: str, at: str, state: str, bucket: str = "month") -> DataFrame:
    """Each event with the key's greatest ``state`` at or before its time, NULL if there is none.

    ``states`` has the columns ``key`` and ``state``, a struct that starts with its time, so
    the greatest one is the latest and its other fields decide ties.  Both tables are merged
    in time order and the state is carried along; no event meets more than one state.
    """
    time = f"{state}.{states.schema[state].dataType.fieldNames()[0]}"
    # Of the states of one moment only the greatest can matter.
    moments = states.groupBy(key, F.col(time).alias("_at")).agg(F.max(state).alias("_state"))
    event = F.struct(*[c for c in events.columns if c != key])
    kind = events.select(event.alias("e")).schema["e"].dataType
    merged = events.select(key, F.col(at).alias("_at"), F.lit(None).cast(states.schema[state].dataType).alias("_state"), event.alias("_event"))
    merged = merged.unionByName(moments.withColumn("_event", F.lit(None).cast(kind)))
    merged = merged.withColumn("_bucket", F.date_trunc(bucket, "_at"))
    within = Window.partitionBy(key, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = merged.withColumn("_within", F.max("_state").over(within)).where(F.col("_event").isNotNull())
    before = _before(merged, key, F.max("_state"), F.max)
    return rows.join(before, [key, "_bucket"]).select(
        key, *[F.col(f"_event.{c}").alias(c) for c in events.columns if c != key], F.coalesce("_within", "_before").alias(state)
    )
