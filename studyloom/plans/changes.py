"""The registry change feed: event normalization, status history, and merging changes
into the studies table.

Events are deduplicated on ``change_id`` and keyed like export rows.  Everything per
study is an aggregation or a window partitioned by the business key: the last event of
a kind is a ``max_by`` over (changed_at, change_id), which Spark combines map-side, so
no study's events are ever collected into one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import category_code, is_placeholder
from ..functions.keys import pipeline_key
from ..schemas import STUDY_COLUMNS
from ..session import stored_frame
from ..operators.sequences import with_neighbours
from .analytics import calendar_fill, trailing_sum
from .integrity import cascade_delete
from .model import KEY

EVENT_ORDER = ["changed_at", "change_id"]


def action_code(c: str = "action") -> F.Column:
    """Action trimmed of spaces and upper-cased, with UPDATE read as UPSERT."""
    code = F.upper(F.trim(F.col(c)))
    return F.when(code == "UPDATE", F.lit("UPSERT")).otherwise(code)


def distinct_events(changes: DataFrame) -> DataFrame:
    """Each change_id once (repeated deliveries of an id are identical)."""
    return changes.dropDuplicates(["change_id"])


def keyed_deliveries(changes: DataFrame) -> DataFrame:
    """Deliveries of events with a time, their business key and their action code (no shuffle)."""
    return (
        changes.where(F.col("changed_at").isNotNull())
        .withColumn(KEY, pipeline_key("brief_title", "organization_full_name", "start_date_raw"))
        .withColumn("action_code", action_code())
    )


def keyed_events(changes: DataFrame) -> DataFrame:
    """Distinct events with a time, their business key and their action code."""
    return keyed_deliveries(distinct_events(changes))


def status_events(changes: DataFrame) -> DataFrame:
    """UPSERT events that carry a status, with the status cleaned like the studies table."""
    return (
        keyed_events(changes)
        .where((F.col("action_code") == "UPSERT") & F.col("overall_status").isNotNull())
        .select(KEY, category_code("overall_status").alias("overall_status"), "changed_at", "change_id")
    )


def event_feed(changes: DataFrame) -> DataFrame:
    """The event table: each change once, with its action code and lateness in seconds."""
    lateness = F.floor(F.expr("timestampdiff(MICROSECOND, changed_at, received_at)") / F.lit(1_000_000))
    return distinct_events(changes).select(
        *changes.columns,
        action_code().alias("action_code"),
        lateness.cast("long").alias("lateness_seconds"),
    )


def latest_status(changes: DataFrame, study_keys: DataFrame) -> DataFrame:
    """Per key with a status event, the status set by its last one and whether a study
    with that key exists."""
    last = status_events(changes).groupBy(KEY).agg(
        F.max_by(F.struct("overall_status", "changed_at", "change_id"), F.struct(*EVENT_ORDER)).alias("e")
    )
    known = study_keys.select(KEY).distinct().withColumn("known_study", F.lit(True))
    return last.join(known, KEY, "left").select(
        KEY,
        "e.overall_status",
        "e.changed_at",
        "e.change_id",
        F.coalesce("known_study", F.lit(False)).alias("known_study"),
    )


def status_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of each key's statuses (type 2 history).

    Consecutive events with the same status (NULL equal to NULL) collapse into one
    interval; each interval ends where the next one starts.  Neighbouring events are
    found per (key, day) with the days stitched together (``operators.sequences``), so a
    study with a huge number of events is still spread over many tasks.
    """
    events = status_events(changes)
    day = F.to_date("changed_at")
    seq = with_neighbours(events, KEY, day, EVENT_ORDER, ["overall_status"])
    kept = seq.where(~F.col("has_prev") | ~F.col("overall_status").eqNullSafe(F.col("prev_overall_status"))).select(
        KEY, "overall_status", "changed_at", "change_id"
    )
    chained = with_neighbours(kept, KEY, day, EVENT_ORDER, [])
    return chained.select(
        KEY,
        "overall_status",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
        "change_id",
    )


def _consecutive(history: DataFrame) -> DataFrame:
    """Intervals that follow another interval of the same key, with the previous status."""
    seq = with_neighbours(history, KEY, F.to_date("valid_from"), ["valid_from", "change_id"], ["overall_status"])
    return seq.where("has_prev").withColumn("from_status", F.col("prev_overall_status"))


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of moves between consecutive statuses, and the keys making each move."""
    pairs = _consecutive(history).select(KEY, "from_status", F.col("overall_status").alias("to_status"))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(KEY).alias("studies")
    )


def terminal_statuses(code_domains: DataFrame) -> DataFrame:
    return code_domains.where((F.col("domain") == "overall_status") & F.col("is_terminal")).select(
        F.col("code").alias("_terminal")
    )


def reopened(history: DataFrame, code_domains: DataFrame) -> DataFrame:
    """Consecutive intervals that leave a terminal status for a non-terminal one."""
    terminal = terminal_statuses(code_domains)
    pairs = _consecutive(history)
    from_t = pairs.join(terminal, pairs["from_status"] == terminal["_terminal"], "left_semi")
    to_t = terminal.withColumnRenamed("_terminal", "_to_terminal")
    flagged = from_t.join(to_t, from_t["overall_status"] == to_t["_to_terminal"], "left_anti")
    return flagged.select(
        KEY,
        "from_status",
        F.col("overall_status").alias("to_status"),
        F.col("valid_from").alias("reopened_at"),
        "change_id",
    )


def lateness_buckets(changes: DataFrame) -> DataFrame:
    """Events per arrival day and lateness bucket, with the largest lateness in hours."""
    events = distinct_events(changes)
    micros = F.expr("timestampdiff(MICROSECOND, changed_at, received_at)")
    hours = micros / F.lit(3_600_000_000.0)
    bucket = (
        F.when(F.col("changed_at").isNull(), "unknown")
        .when(micros < 0, "early")
        .when(micros < F.lit(3_600_000_000), "on_time")
        .when(micros < F.lit(48 * 3_600_000_000), "delayed")
        .otherwise("late")
    )
    return (
        events.select(F.to_date("received_at").alias("received_date"), bucket.alias("bucket"), hours.alias("_h"))
        .groupBy("received_date", "bucket")
        .agg(F.count(F.lit(1)).alias("events"), F.max("_h").cast("double").alias("max_lateness_hours"))
    )


def rolling_change_volume(changes: DataFrame, days: int = 7) -> DataFrame:
    """Change events per event day, every day from first to last, with a trailing total."""
    per_day = (
        distinct_events(changes)
        .where(F.col("changed_at").isNotNull())
        .groupBy(F.to_date("changed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    filled = calendar_fill(per_day, "day", "DAY")
    return trailing_sum(filled, "day", "events", days, f"rolling_{days}").orderBy("day")


def apply_changes(studies: DataFrame, changes: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Merge change events into a studies table by business key.

    Per key, in (changed_at, change_id) order: a DELETE removes the study and later events
    change nothing; UPSERT sets the status from a non-NULL overall_status and the phase
    from a non-NULL phases_raw (category-cleaned, a placeholder setting NULL).  Other
    actions and keys without a study change nothing.  ``last_changed_at`` is the time of
    the last event that set a field.  With ``as_of`` only events that happened and
    arrived by then apply.  Reapplying the same events gives the same table; so does a
    repeated delivery, and repeats need not be dropped first.
    """
    events = keyed_deliveries(changes)
    if as_of is not None:
        limit = F.lit(as_of).cast("timestamp_ntz")
        events = events.where((F.col("changed_at") <= limit) & (F.col("received_at") <= limit))
    upsert = F.col("action_code") == "UPSERT"
    order = F.struct(*EVENT_ORDER)
    sets_status = upsert & F.col("overall_status").isNotNull()
    sets_phase = upsert & F.col("phases_raw").isNotNull()
    per_key = events.groupBy(KEY).agg(
        F.max_by(F.struct(category_code("overall_status").alias("v")), F.when(sets_status, order)).alias("_s"),
        F.max(F.when(sets_status, order)).alias("_s_at"),
        F.max_by(F.struct(category_code("phases_raw").alias("v")), F.when(sets_phase, order)).alias("_p"),
        F.max(F.when(sets_phase, order)).alias("_p_at"),
        F.max(F.col("action_code") == "DELETE").alias("_deleted"),
    )
    merged = (
        studies.join(per_key, KEY, "left")
        .where(~F.coalesce("_deleted", F.lit(False)))
        .withColumn(
            "overall_status", F.when(F.col("_s_at").isNotNull(), F.col("_s.v")).otherwise(F.col("overall_status"))
        )
        .withColumn("phase", F.when(F.col("_p_at").isNotNull(), F.col("_p.v")).otherwise(F.col("phase")))
        .withColumn("last_changed_at", F.greatest(F.col("_s_at.changed_at"), F.col("_p_at.changed_at")))
    )
    return merged.select(*STUDY_COLUMNS, "last_changed_at")


def deleted_keys(changes: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Business keys removed by a DELETE event."""
    events = keyed_deliveries(changes)
    if as_of is not None:
        limit = F.lit(as_of).cast("timestamp_ntz")
        events = events.where((F.col("changed_at") <= limit) & (F.col("received_at") <= limit))
    return events.where(F.col("action_code") == "DELETE").select(KEY).distinct()


def apply_deletes_to_model(tables: dict[str, DataFrame], studies: DataFrame, gone: DataFrame) -> dict[str, DataFrame]:
    """Remove the studies whose keys are in ``gone`` and all rows hanging from them.

    ``studies`` needs only ids and keys.  The removed ids are stored once for all tables.
    """
    ids = studies.join(gone, KEY, "left_semi").select("study_id")
    return cascade_delete(tables, stored_frame(ids))


def orphan_events(changes: DataFrame, study_keys: DataFrame) -> DataFrame:
    """Events that cannot be applied, once per (change_id, reason)."""
    events = distinct_events(changes).withColumn(
        KEY, pipeline_key("brief_title", "organization_full_name", "start_date_raw")
    )
    known = study_keys.select(KEY).distinct().withColumn("_known", F.lit(True))
    tagged = events.join(known, KEY, "left")
    code = action_code()
    reasons = F.filter(
        F.array(
            F.when(F.col("changed_at").isNull(), F.lit("no_event_time")),
            F.when(code.isNull() | ~code.isin("UPSERT", "DELETE"), F.lit("bad_action")),
            F.when(is_placeholder("brief_title"), F.lit("placeholder_title")),
            F.when(~is_placeholder("brief_title") & F.col("_known").isNull(), F.lit("unknown_study")),
        ),
        lambda x: x.isNotNull(),
    )
    return tagged.select("change_id", F.explode(reasons).alias("reason"), "received_at")


def time_to_completion(study_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Days from start date to the first COMPLETED status event, per phase.

    The median is exact: days are counted per (phase, days) value first, so the ordered
    window that finds the median runs over distinct day values, whose number is bounded
    by the span of dates, never over the studies themselves.
    """
    completed = (
        status_events(changes)
        .where(F.col("overall_status") == "COMPLETED")
        .groupBy(KEY)
        .agg(F.min("changed_at").alias("_done_at"))
    )
    durations = (
        study_rows.where(F.col("start_date").isNotNull())
        .join(completed, KEY)
        .select("phase", F.datediff(F.to_date("_done_at"), F.col("start_date")).alias("days"))
    )
    histogram = durations.groupBy("phase", "days").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy("phase").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("phase")
    ranked = histogram.withColumn("_cum", F.sum("_n").over(w_cum)).withColumn("_total", F.sum("_n").over(w_all))
    return ranked.groupBy("phase").agg(
        F.max("_total").alias("studies"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("days"))).cast("int").alias("median_days"),
        (F.sum(F.col("days") * F.col("_n")) / F.max("_total")).cast("double").alias("mean_days"),
    )


LATE_CHANGE_REPORT_SQL = """
WITH events AS (SELECT DISTINCT ON (change_id) * FROM study_changes ORDER BY change_id),
late AS (
    SELECT received_at::DATE AS received_date, epoch_us(received_at) - epoch_us(changed_at) AS us,
        changed_at IS NULL AS unknown FROM events
)
SELECT received_date,
    CASE WHEN unknown THEN 'unknown' WHEN us < 0 THEN 'early' WHEN us < 3600000000 THEN 'on_time'
         WHEN us < 172800000000 THEN 'delayed' ELSE 'late' END AS bucket,
    count(*)::BIGINT AS events, max(us / 3600000000.0)::DOUBLE AS max_lateness_hours
FROM late GROUP BY 1, 2
"""

ROLLING_CHANGE_VOLUME_SQL = """
WITH events AS (SELECT DISTINCT ON (change_id) * FROM study_changes ORDER BY change_id),
days AS (SELECT changed_at::DATE AS day, count(*) AS events FROM events WHERE changed_at IS NOT NULL GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series((SELECT min(day) FROM days), (SELECT max(day) FROM days), INTERVAL 1 DAY))::DATE AS day
),
filled AS (SELECT c.day, coalesce(d.events, 0)::BIGINT AS events FROM calendar c LEFT JOIN days d USING (day))
SELECT day, events, sum(events) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7
FROM filled
"""
