"""Reports beyond the five fixed ones: completion by sponsor class, per-condition top
interventions, co-occurrence, leaderboards, cubes, trends and distributions.

Each is a declarative plan over the model's lazy frames.  Per-group top-k uses a
ranking window with a limit filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so a hot group never ships more than k rows
per input partition.  Calendar series are filled from a generated month or day range
whose length is bounded by the date span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import fold_name
from .model import KEY, StudyModel
from .reports import rate


def completion_by_org_class(model: StudyModel) -> DataFrame:
    """Completion, termination and withdrawal counts per organization class."""
    status = F.col("overall_status")
    return (
        model.study_rows.groupBy("organization_class")
        .agg(
            F.count(F.lit(1)).alias("total_trials"),
            F.count_if(status == "COMPLETED").cast("long").alias("completed_trials"),
            F.count_if(status.isin("TERMINATED", "WITHDRAWN")).cast("long").alias("stopped_trials"),
        )
        .withColumn("completion_rate", rate("completed_trials", "total_trials"))
        .orderBy(F.desc("total_trials"), F.asc_nulls_last("organization_class"))
    )


def top_interventions_per_condition(model: StudyModel, k: int = 5) -> DataFrame:
    """For each condition, the ``k`` interventions most often studied with it."""
    pairs = (
        model.links("conditions")
        .join(model.links("interventions"), KEY)
        .groupBy("condition_name", "intervention_name")
        .agg(F.count(F.lit(1)).alias("study_count"))
    )
    w = Window.partitionBy("condition_name").orderBy(F.desc("study_count"), F.asc("intervention_name"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("condition_name", "intervention_name", "study_count", "rank")
    )


def condition_cooccurrence(model: StudyModel, min_studies: int = 3) -> DataFrame:
    """Unordered pairs of conditions listed together by at least ``min_studies`` studies.

    A pair is linked to no more studies than either of its conditions, so conditions on
    fewer than ``min_studies`` studies are dropped first (the Apriori pruning).  Pairs
    are then formed inside one study's own list of the remaining conditions (a self-join
    on the study key), and the pair counts are combined map-side before the shuffle.
    """
    links = model.links("conditions")
    frequent = (
        links.groupBy("condition_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_studies)
        .select("condition_name")
    )
    links = links.join(frequent, "condition_name", "left_semi")
    a = links.select(KEY, F.col("condition_name").alias("condition_a"))
    b = links.select(KEY, F.col("condition_name").alias("condition_b"))
    return (
        a.join(b, KEY)
        .where(F.col("condition_a") < F.col("condition_b"))
        .groupBy("condition_a", "condition_b")
        .agg(F.count(F.lit(1)).alias("study_count"))
        .where(F.col("study_count") >= min_studies)
    )


def sponsor_leaderboard(model: StudyModel, k: int = 10) -> DataFrame:
    """Per organization class, the ``k`` sponsors with the most studies and their share."""
    studies = model.study_rows
    totals = studies.groupBy("organization_class").agg(F.count(F.lit(1)).alias("_class_total"))
    per_org = (
        studies.where(F.col("organization_full_name").isNotNull())
        .groupBy("organization_class", "organization_full_name")
        .agg(F.count(F.lit(1)).alias("study_count"))
    )
    w = Window.partitionBy("organization_class").orderBy(F.desc("study_count"), F.asc("organization_full_name"))
    ranked = per_org.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(totals, ranked["organization_class"].eqNullSafe(totals["organization_class"])).select(
        ranked["organization_class"],
        "organization_full_name",
        "study_count",
        "rank",
        (F.col("study_count") / F.col("_class_total")).cast("double").alias("share"),
    )


def activity_cube(model: StudyModel) -> DataFrame:
    """Study and completed counts for every subset of (type, phase, class), with flags."""
    return model.study_rows.cube("study_type", "phase", "organization_class").agg(
        (F.grouping("study_type") == 1).alias("type_all"),
        (F.grouping("phase") == 1).alias("phase_all"),
        (F.grouping("organization_class") == 1).alias("class_all"),
        F.count(F.lit(1)).alias("study_count"),
        F.count_if(F.col("overall_status") == "COMPLETED").cast("long").alias("completed_count"),
    )


def _split_count(studies: DataFrame, column: str, part_expr, out: str) -> DataFrame:
    """Distinct studies per list part of ``column``, plus a NULL row for NULL lists."""
    parts = (
        studies.where(F.col(column).isNotNull())
        .select(KEY, F.explode(F.split(column, ",")).alias("_p"))
        .select(KEY, part_expr(F.col("_p")).alias(out))
        .where(F.col(out) != "")
        .distinct()
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("study_count"))
    )
    nulls = studies.where(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("study_count"))
    return parts.unionByName(nulls.select(F.lit(None).cast("string").alias(out), "study_count"))


def studies_by_single_phase(model: StudyModel) -> DataFrame:
    """Studies per single phase code; a combined code counts in each of its phases."""
    return _split_count(
        model.study_rows, "phase", lambda p: F.regexp_replace(p, r"^[_ ]+|[_ ]+$", ""), "phase_code"
    )


def age_group_distribution(model: StudyModel) -> DataFrame:
    """Studies per eligible age group; a study open to several groups counts in each."""
    return _split_count(model.study_rows, "standard_age", lambda p: F.upper(F.trim(p)), "age_group")


def top_outcome_measures(model: StudyModel, k: int = 25) -> DataFrame:
    """The ``k`` outcome measures reached by the most studies."""
    counts = (
        model.outcome_rows.select("outcome_measure", KEY)
        .distinct()
        .groupBy("outcome_measure")
        .agg(F.count(F.lit(1)).alias("study_count"))
    )
    top = counts.orderBy(F.desc("study_count"), F.asc("outcome_measure")).limit(k)
    w = Window.orderBy(F.desc("study_count"), F.asc("outcome_measure"))
    return top.withColumn("rank", F.row_number().over(w))


def _dated(model: StudyModel) -> DataFrame:
    return model.study_rows.where(F.col("start_date").isNotNull()).withColumn(
        "start_year", F.year("start_date")
    )


def condition_trends(model: StudyModel) -> DataFrame:
    """Per condition and start year: studies, share of the year's dated studies, and the
    change from the condition's count in the previous calendar year."""
    dated = _dated(model)
    per_year = dated.groupBy("start_year").agg(F.count(F.lit(1)).alias("_year_total"))
    counts = (
        model.links("conditions")
        .join(dated.select(KEY, "start_year"), KEY)
        .groupBy("condition_name", "start_year")
        .agg(F.count(F.lit(1)).alias("study_count"))
    )
    w = Window.partitionBy("condition_name").orderBy("start_year")
    prev_year = F.lag("start_year").over(w)
    prev_count = F.lag("study_count").over(w)
    prev = F.when(prev_year == F.col("start_year") - 1, prev_count).otherwise(F.lit(0))
    return (
        counts.withColumn("_prev", prev)
        .join(per_year, "start_year")
        .select(
            "condition_name",
            "start_year",
            "study_count",
            (F.col("study_count") / F.col("_year_total")).cast("double").alias("share"),
            (F.col("study_count") - F.col("_prev")).cast("long").alias("yoy_change"),
        )
    )


def calendar_fill(counts: DataFrame, column: str, step: str) -> DataFrame:
    """Every period between the first and last value of ``column`` (a date), with the
    counts of ``counts`` and 0 where it has none.  The period list is generated from the
    two bounds, so its size depends on the date span only."""
    bounds = counts.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    periods = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL 1 {step}"))).alias(column))
    value_cols = [c for c in counts.columns if c != column]
    filled = periods.join(counts, column, "left")
    return filled.select(column, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in value_cols])


def trailing_sum(df: DataFrame, order_col: str, value_col: str, periods: int, out: str) -> DataFrame:
    """Sum of ``value_col`` over this row and the ``periods - 1`` before it.

    The input is one row per calendar period (see ``calendar_fill``), a table whose size
    is bounded by the date span, so one ordered window over it is cheap.
    """
    w = Window.orderBy(order_col).rowsBetween(-(periods - 1), 0)
    return df.withColumn(out, F.sum(value_col).over(w).cast("long"))


def rolling_starts_by_month(model: StudyModel) -> DataFrame:
    """Study starts per calendar month, every month from first to last, with a trailing
    twelve-month total."""
    months = (
        model.study_rows.where(F.col("start_date").isNotNull())
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("starts"))
    )
    filled = calendar_fill(months, "month", "MONTH")
    return trailing_sum(filled, "month", "starts", 12, "rolling_12").orderBy("month")


def organization_yearly_activity(model: StudyModel) -> DataFrame:
    """Studies per class and start year, the previous year's count and the growth rate."""
    counts = _dated(model).groupBy("organization_class", "start_year").agg(F.count(F.lit(1)).alias("study_count"))
    w = Window.partitionBy("organization_class").orderBy("start_year")
    prev = F.when(F.lag("start_year").over(w) == F.col("start_year") - 1, F.lag("study_count").over(w)).otherwise(0)
    out = counts.withColumn("prev_count", prev.cast("long"))
    growth = F.when(
        F.col("prev_count") > 0, (F.col("study_count") - F.col("prev_count")) / F.col("prev_count")
    ).cast("double")
    return out.withColumn("growth", growth)


def start_precision_profile(model: StudyModel) -> DataFrame:
    """Studies per start year and date precision; undated studies form one NULL row."""
    return model.study_rows.groupBy(
        F.year("start_date").alias("start_year"), F.col("start_date_precision")
    ).agg(F.count(F.lit(1)).alias("study_count"))


def condition_name_variants(model: StudyModel) -> DataFrame:
    """Condition names that differ only in case or spacing, with the studies they reach."""
    names = model.dim_names("conditions").withColumn("folded_name", fold_name("condition_name"))
    groups = (
        names.groupBy("folded_name")
        .agg(F.array_sort(F.collect_set("condition_name")).alias("variants"))
        .where(F.size("variants") >= 2)
    )
    reach = (
        model.links("conditions")
        .withColumn("folded_name", fold_name("condition_name"))
        .join(groups.select("folded_name"), "folded_name", "left_semi")
        .groupBy("folded_name")
        .agg(F.count_distinct(KEY).alias("study_count"))
    )
    return groups.join(reach, "folded_name", "left").select(
        "folded_name", "variants", F.coalesce("study_count", F.lit(0)).alias("study_count")
    )


def organization_name_variants(model: StudyModel) -> DataFrame:
    """Sponsor names that differ only in case or spacing, with their studies counted together."""
    named = model.study_rows.where(F.col("organization_full_name").isNotNull()).withColumn(
        "folded_name", fold_name("organization_full_name")
    )
    return (
        named.groupBy("folded_name")
        .agg(
            F.array_sort(F.collect_set("organization_full_name")).alias("variants"),
            F.count(F.lit(1)).alias("study_count"),
        )
        .where(F.size("variants") >= 2)
    )


# Folding used by the variant reports, in DuckDB: every Unicode white space run (and
# U+001C..U+001F) to one space, ends stripped, lower case.
_FOLD_SPACE_SQL = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+"


def _fold_sql(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '{_FOLD_SPACE_SQL}', ' ', 'g'), ' '))"


def sponsor_canonical_names(model: StudyModel) -> DataFrame:
    """Each study with a sponsor, with the canonical spelling of that sponsor: the most
    frequent stored spelling among names with the same folded form (case and spacing
    ignored), ties to the smallest by code point; ``spellings`` counts the variants.

    Spelling counts are one aggregation; the pick per folded name is a top-1 window that
    Spark limits before the shuffle; the join back has one row per folded name on the
    canonical side, so a sponsor with a huge share of studies is split by adaptive
    skew handling.
    """
    named = model.study_rows.where(F.col("organization_full_name").isNotNull()).select(
        KEY, "organization_full_name", fold_name("organization_full_name").alias("_folded")
    )
    spellings = named.groupBy("_folded", "organization_full_name").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_folded").orderBy(F.desc("_n"), F.asc("organization_full_name"))
    canonical = spellings.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "_folded", F.col("organization_full_name").alias("canonical_name")
    )
    variety = spellings.groupBy("_folded").agg(F.count(F.lit(1)).alias("spellings"))
    return named.join(canonical, "_folded").join(variety, "_folded").select(
        KEY, "organization_full_name", "canonical_name", "spellings"
    )
