"""Dense surrogate ids (1..N) assigned without a global sort or a single-partition window.

Each row first gets ``monotonically_increasing_id()``, whose upper bits are the
partition index and lower bits the row's position inside that partition.  One small
aggregation counts rows per partition (one row per partition, so its size is bounded
by the partition count, not by the data); a running sum over those counts gives each
partition's offset, and the id is offset + position + 1.  The input must read back the
same way twice, so it is checkpointed unless the caller knows it is deterministic
(for example a narrow projection of a checkpoint or a Parquet scan).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


@dataclass
class DenseIds:
    frame: DataFrame
    rows: int


def with_dense_id(
    df: DataFrame,
    id_col: str,
    deterministic: bool = False,
    order_by: str | None = None,
) -> DenseIds:
    """Return ``df`` with a dense ``id_col`` from 1 and its row count.

    With ``order_by``, a column of distinct values, ids follow its order.  They are the same
    in every run and for any number of partitions, because these hold ranges of sorted
    values.  Only the values are sorted and numbered; the other columns are joined to them.
    """
    if order_by and df.columns != [order_by]:
        numbered = with_dense_id(df.select(order_by), id_col, order_by=order_by)
        return DenseIds(numbered.frame.join(df, order_by).select(id_col, *df.columns), numbered.rows)
    if order_by:
        df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    base = df if deterministic else reliable_checkpoint(df)
    spark = base.sparkSession
    mid = F.monotonically_increasing_id()
    tagged = base.withColumn("_mid", mid)
    part = F.shiftright(F.col("_mid"), 33)
    counts = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    counts.sort(key=lambda r: r["_part"])
    offsets, running = [], 0
    for r in counts:
        offsets.append((int(r["_part"]), running))
        running += int(r["_n"])
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    framed = (
        tagged.join(F.broadcast(offset_df), part == F.col("_part"))
        .withColumn(id_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid", "_part", "_offset")
    )
    cols = [id_col] + [c for c in framed.columns if c != id_col]
    return DenseIds(framed.select(*cols), running)

