"""Data-quality jobs over staging: rule validation with quarantine, the audit of rows that
do not become studies, per-file reconciliation and column profiles, date consistency,
sponsor duplicate rates and the delivery history of each study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (
    PLACEHOLDERS,
    blank_to_null,
    category_code,
    is_placeholder,
    placeholder_to_null,
)
from ..functions.dates import file_delivery_date, pipeline_date_parts
from ..schemas import TEXT_COLUMNS
from ..session import reliable_checkpoint
from ..sources.staging import distinct_rows
from .model import KEY, StudyModel

ROW_ID = ["source_file_name", "row_num"]

# Category columns checked against a code domain: (staging column, domain).
CHECKED_DOMAINS = [
    ("overall_status", "overall_status"),
    ("study_type", "study_type"),
    ("organization_class", "organization_class"),
    ("primary_purpose", "primary_purpose"),
    ("responsible_party", "responsible_party"),
]

LONG_TITLE_CHARS = 300


def _parts(c, strip_pattern: str) -> F.Column:
    return F.transform(F.split(c, ","), lambda p: F.regexp_replace(p, strip_pattern, ""))


def validate_and_quarantine(staging: DataFrame, code_domains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check every distinct staging row against content rules and the valid code lists.

    Returns (violations, passed): one violation per (row, broken rule) with the raw
    value checked, and the staging rows that broke no rule, unchanged.
    """
    rows = distinct_rows(staging)
    matched, date, _ = pipeline_date_parts("start_date_raw")
    title = F.trim("brief_title")
    checks = [
        ("missing_title", is_placeholder("brief_title"), F.col("brief_title")),
        (
            "long_title",
            ~is_placeholder("brief_title") & (F.char_length(title) > LONG_TITLE_CHARS),
            F.col("brief_title"),
        ),
        ("bad_start_date", ~is_placeholder("start_date_raw") & date.isNull(), F.col("start_date_raw")),
    ]
    coded = []
    for column, domain in CHECKED_DOMAINS:
        code = category_code(column)
        coded.append((f"bad_{domain}", domain, column, F.when(code.isNotNull(), F.array(code))))
    phase_parts = _parts(category_code("phases_raw"), r"^[_ ]+|[_ ]+$")
    coded.append(("bad_phase", "phase", "phases_raw", phase_parts))
    age_parts = _parts(placeholder_to_null("standard_age_raw"), r"^ +| +$")
    coded.append(("bad_standard_age", "standard_age", "standard_age_raw", age_parts))
    used = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(domain).alias("domain"), F.col(raw).alias("raw_value"), parts.alias("codes"))
            for rule, domain, raw, parts in coded
        ]
    )
    unknown = (
        rows.select(*ROW_ID, F.explode(used).alias("u"))
        .select(*ROW_ID, "u.rule", "u.domain", "u.raw_value", F.explode("u.codes").alias("code"))
        .join(code_domains.select("domain", "code"), ["domain", "code"], "left_anti")
        .select(*ROW_ID, "rule", "raw_value")
        .distinct()
    )
    flagged = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(name).alias("rule"), raw.alias("raw_value")))
                for name, cond, raw in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    malformed = rows.select(*ROW_ID, F.explode(flagged).alias("v")).select(*ROW_ID, "v.rule", "v.raw_value")
    violations = reliable_checkpoint(malformed.unionByName(unknown))
    passed = rows.join(violations.select(*ROW_ID), ROW_ID, "left_anti").select(*rows.columns)
    return violations, passed


def rejected_rows_audit(staging: DataFrame) -> DataFrame:
    """Every distinct staging row that does not become a study, with the reason.

    Placeholder titles give ``placeholder_title``; other rows that are not their key's
    first row give ``duplicate_key`` with the surviving row.  ``copies`` counts the
    row's whole repeats in staging.
    """
    copies = staging.groupBy(*ROW_ID).agg(F.count(F.lit(1)).alias("copies"))
    placeholder = (
        staging.where(is_placeholder("brief_title"))
        .select(*ROW_ID)
        .distinct()
        .select(
            *ROW_ID,
            F.lit("placeholder_title").alias("reason"),
            F.lit(None).cast("string").alias(KEY),
            F.lit(None).cast("string").alias("kept_file"),
            F.lit(None).cast("long").alias("kept_row_num"),
        )
    )
    merged = (
        StudyModel(staging)
        .row_roles.where(~F.col("is_first"))
        .select(*ROW_ID, F.lit("duplicate_key").alias("reason"), KEY, "kept_file", "kept_row_num")
    )
    return placeholder.unionByName(merged).join(copies, ROW_ID)


def load_reconciliation(staging: DataFrame) -> DataFrame:
    """Per export file: rows received, distinct, repeated, rejected, merged, studies, outcomes.

    Distinct counts per file are computed over (file, row) pairs first, so a file holding
    a large share of all rows is counted by many tasks.
    """
    received = staging.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_distinct("row_num").alias("distinct_rows"),
        F.count_distinct(F.when(is_placeholder("brief_title"), F.col("row_num"))).alias("rejected_titles"),
    )
    roles = StudyModel(staging).row_roles
    kept = roles.groupBy("source_file_name").agg(
        F.count_if(~F.col("is_first")).cast("long").alias("merged_duplicates"),
        F.count_if(F.col("is_first")).cast("long").alias("studies"),
        F.count_if(~is_placeholder("outcome_measure_raw")).cast("long").alias("outcomes"),
    )
    out = received.join(kept, "source_file_name", "left")
    return out.select(
        "source_file_name",
        "staged_rows",
        "distinct_rows",
        (F.col("staged_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "rejected_titles",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("merged_duplicates", "studies", "outcomes")],
    )


def column_quality_profile(staging: DataFrame) -> DataFrame:
    """Per file and text column: rows, NULLs, placeholders, distinct values, longest value."""
    long = distinct_rows(staging).unpivot(
        ["source_file_name"], TEXT_COLUMNS, "column_name", "value"
    )
    value = F.col("value")
    return long.groupBy("source_file_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).cast("long").alias("null_count"),
        F.count_if(value.isNotNull() & F.lower(F.trim(value)).isin(*PLACEHOLDERS)).cast("long").alias(
            "placeholder_count"
        ),
        F.count_distinct(value).alias("distinct_count"),
        F.max(F.char_length(value)).cast("int").alias("max_length"),
    )


def date_consistency_check(staging: DataFrame) -> DataFrame:
    """Completed studies starting after their export date, and rows of one key whose
    parsed start dates disagree (NULL differing from a date)."""
    _, date, _ = pipeline_date_parts("start_date_raw")
    rows = StudyModel(staging).distinct_valid.select(
        *ROW_ID,
        KEY,
        date.alias("start_date"),
        file_delivery_date("source_file_name").alias("file_date"),
        category_code("overall_status").alias("_status"),
    )
    # Per key, the smallest and largest date as text (NULL as ''): they differ exactly when
    # some row of the key has a date different from another's.  An aggregation, not a
    # window, so a key with very many rows is combined map-side.
    as_text = F.coalesce(F.col("start_date").cast("string"), F.lit(""))
    spread = rows.groupBy(KEY).agg((F.min(as_text) != F.max(as_text)).alias("_conflict"))
    rows = rows.join(spread, KEY)
    checks = F.filter(
        F.array(
            F.when(
                (F.col("_status") == "COMPLETED") & (F.col("start_date") > F.col("file_date")),
                F.lit("completed_after_export"),
            ),
            F.when(F.col("_conflict"), F.lit("date_conflict")),
        ),
        lambda x: x.isNotNull(),
    )
    return rows.select(
        *ROW_ID, F.explode(checks).alias("check_name"), KEY, "start_date", "file_date"
    )


def duplicate_rate_by_sponsor(staging: DataFrame, min_rows: int = 50, sigmas: float = 3.0) -> DataFrame:
    """Share of each sponsor's distinct valid rows that repeat an existing study, flagged
    when it exceeds the overall rate by more than ``sigmas`` binomial standard errors."""
    roles = StudyModel(staging).row_roles
    per = roles.groupBy(blank_to_null("organization_full_name").alias("organization_full_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_first")).cast("long").alias("duplicates"),
    )
    overall = per.agg(F.sum("duplicates").alias("d"), F.sum("rows").alias("n")).first()
    p = (overall["d"] or 0) / overall["n"] if overall and overall["n"] else 0.0
    rate_col = (F.col("duplicates") / F.col("rows")).cast("double")
    limit = F.lit(p) + F.lit(sigmas) * F.sqrt(F.lit(p * (1 - p)) / F.col("rows"))
    return per.select(
        "organization_full_name",
        "rows",
        "duplicates",
        rate_col.alias("duplicate_rate"),
        ((F.col("rows") >= min_rows) & (rate_col > limit)).alias("anomalous"),
    )


def study_delivery_history(staging: DataFrame) -> DataFrame:
    """Per business key: first and last export file, files, rows and the statuses seen."""
    return (
        StudyModel(staging)
        .distinct_valid.groupBy(KEY)
        .agg(
            F.min("source_file_name").alias("first_file"),
            F.max("source_file_name").alias("last_file"),
            F.count_distinct("source_file_name").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(category_code("overall_status"))).alias("statuses"),
        )
        .withColumn("status_changed", F.size("statuses") > 1)
    )
