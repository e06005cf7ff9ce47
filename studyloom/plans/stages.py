"""Each step of the curated build as its own job over the whole staging table.

The curated model applies these steps inside larger plans; run alone they show what one
step does to every staging row, which is how a data team inspects a rule change before
rebuilding.  Every job reads the distinct staging rows (or, for the term explosion, all
rows) and returns (source_file_name, row_num) with the step's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (
    blank_to_null as _blank_to_null,
    category_code,
    clean_free_text as _clean_free_text,
    is_placeholder,
    placeholder_to_null as _placeholder_to_null,
)
from ..functions.dates import pipeline_date_parts
from ..functions.keys import pipeline_key
from ..functions.terms import term_items
from ..schemas import TERM_FIELDS
from ..sources.staging import distinct_rows
from .model import KEY, StudyModel

ROW_ID = ["source_file_name", "row_num"]


def blank_to_null(staging: DataFrame) -> DataFrame:
    """Sponsor names trimmed of spaces, NULL only when empty (``Unknown`` is kept)."""
    return distinct_rows(staging).select(
        *ROW_ID, "organization_full_name", _blank_to_null("organization_full_name").alias("cleaned")
    )


def placeholder_to_null(staging: DataFrame) -> DataFrame:
    """Full title and standard age: placeholders NULL, other values trimmed of spaces."""
    return distinct_rows(staging).select(
        *ROW_ID,
        _placeholder_to_null("full_title").alias("full_title"),
        _placeholder_to_null("standard_age_raw").alias("standard_age"),
    )


def category_codes(staging: DataFrame) -> DataFrame:
    """The six category columns as pipeline codes (trimmed, spaces to '_', upper case)."""
    return distinct_rows(staging).select(
        *ROW_ID,
        *[
            category_code(c).alias(out)
            for c, out in [
                ("organization_class", "organization_class"),
                ("responsible_party", "responsible_party"),
                ("overall_status", "overall_status"),
                ("primary_purpose", "primary_purpose"),
                ("study_type", "study_type"),
                ("phases_raw", "phase"),
            ]
        ],
    )


def clean_free_text(staging: DataFrame) -> DataFrame:
    """Intervention description and outcome: placeholders NULL, whitespace runs one space."""
    return distinct_rows(staging).select(
        *ROW_ID,
        _clean_free_text("intervention_description_raw").alias("intervention_description"),
        _clean_free_text("outcome_measure_raw").alias("outcome_measure"),
    )


def require_title(staging: DataFrame) -> DataFrame:
    """Rows whose brief title is real, with the title trimmed of spaces."""
    return (
        distinct_rows(staging)
        .where(~is_placeholder("brief_title"))
        .select(*ROW_ID, F.trim("brief_title").alias("brief_title"))
    )


def business_key(staging: DataFrame) -> DataFrame:
    """The pipeline business key of every row (title, sponsor and raw date text)."""
    key = pipeline_key("brief_title", "organization_full_name", "start_date_raw")
    return distinct_rows(staging).select(*ROW_ID, key.alias(KEY))


def parse_start_date(staging: DataFrame) -> DataFrame:
    """The pipeline start date of every row; ``impossible`` marks a recognised shape that
    names no calendar day (such a row fails the build if it becomes a study)."""
    matched, date, _ = pipeline_date_parts("start_date_raw")
    return distinct_rows(staging).select(
        *ROW_ID, "start_date_raw", date.alias("start_date"), (matched & date.isNull()).alias("impossible")
    )


def date_precision(staging: DataFrame) -> DataFrame:
    """The precision label (day, month, year) of every row's raw start date shape."""
    _, _, precision = pipeline_date_parts("start_date_raw")
    return distinct_rows(staging).select(*ROW_ID, "start_date_raw", precision.alias("start_date_precision"))


def explode_terms(staging: DataFrame) -> DataFrame:
    """One row per item of the three comma-separated term lists of every staging row."""
    parts = [F.transform(term_items(source), _tag(field)) for field, (source, *_rest) in TERM_FIELDS.items()]
    exploded = staging.select(*ROW_ID, F.explode(F.flatten(F.array(*parts))).alias("t"))
    return exploded.select(*ROW_ID, "t.field", "t.item")


def _tag(field: str):
    return lambda x: F.struct(F.lit(field).alias("field"), x.alias("item"))


def dedup_first(staging: DataFrame) -> DataFrame:
    """The surviving row of each business key: (key, source_file_name, row_num)."""
    return StudyModel(staging).survivor_columns([]).select(KEY, *ROW_ID)


def surrogate_ids(staging: DataFrame) -> DataFrame:
    """Dense study ids from 1 for every business key: (study_id, key)."""
    return StudyModel(staging).studies.select("study_id", KEY)


def backfill_start_date(staging: DataFrame) -> DataFrame:
    """Each study's start date and precision, taken from its surviving staging row."""
    return StudyModel(staging).study_rows.select(KEY, "start_date", "start_date_precision")
