"""New outcome measures soon after a status change, found on the change stream.

A status event meets the outcome events of its study in the thirty days after it.  Both
sides carry a watermark, and the join bounds their distance in time, so Spark forgets an
event once no partner can come any more.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import category_code, clean_free_text, is_placeholder
from ..functions.keys import pipeline_key
from ..plans.changes import action_code
from ..plans.model import KEY
from .change_feed import change_stream, one_state_partition_per_core, run_until_idle
from .sessions import instant

WITHIN = _dt.timedelta(days=30)


def upserts_in_time(events: DataFrame, within: _dt.timedelta = WITHIN) -> DataFrame:
    """Upserts with a time that arrived at most ``within`` after it, keyed like studies."""
    late = F.expr("timestampdiff(MICROSECOND, changed_at, received_at)")
    in_time = late <= F.lit(within // _dt.timedelta(microseconds=1))
    return events.where((action_code() == "UPSERT") & in_time).withColumn(
        KEY, pipeline_key("brief_title", "organization_full_name", "start_date_raw")
    )


def status_side(events: DataFrame) -> DataFrame:
    return events.where(F.col("overall_status").isNotNull()).select(
        F.col("change_id").alias("status_change_id"),
        F.col(KEY).alias("status_key"),
        F.col("changed_at").alias("status_changed_at"),
        category_code("overall_status").alias("overall_status"),
    )


def outcome_side(events: DataFrame) -> DataFrame:
    return events.where(~is_placeholder("outcome_measure_raw")).select(
        F.col("change_id").alias("outcome_change_id"),
        KEY,
        F.col("changed_at").alias("outcome_changed_at"),
        clean_free_text("outcome_measure_raw").alias("outcome_measure"),
    )


def outcome_changes(spark: SparkSession, source: str, table: str, checkpoint: str, within: _dt.timedelta = WITHIN) -> None:
    """Append each pair of a status event and a later outcome event of its study to ``table``.

    Changes arrive in ``source`` in ``received_at`` order and are dated no later than they
    arrive, so an event that is in time is never behind the watermark.
    """
    seconds = int(within.total_seconds())
    delay = f"{seconds + 1} seconds"

    def side(pick, number: str, time: str, at: str) -> DataFrame:
        timed = pick(upserts_in_time(change_stream(spark, source), within)).withColumn(at, instant(time))
        return timed.withWatermark(at, delay).dropDuplicates([number, at])

    statuses = side(status_side, "status_change_id", "status_changed_at", "status_at")
    outcomes = side(outcome_side, "outcome_change_id", "outcome_changed_at", "outcome_at")
    follows = F.expr(f"outcome_at > status_at AND outcome_at <= status_at + INTERVAL {seconds} SECONDS")
    pairs = statuses.join(outcomes, (F.col("status_key") == F.col(KEY)) & follows)
    out = pairs.select(
        "status_change_id", "outcome_change_id", KEY, "status_changed_at", "outcome_changed_at", "overall_status", "outcome_measure"
    )
    with one_state_partition_per_core(spark):
        query = (
            out.writeStream.format("parquet")
            .option("path", table)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    run_until_idle(query)
