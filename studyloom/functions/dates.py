"""Partial start dates: shape matching, calendar validation and precision labels.

Registry start dates arrive as typed text in several shapes.  A date is built from the
matched digits and validated against the calendar with ``try_to_date``; precision says
how much of it was known (``day``, ``month`` or ``year``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import col, scrub

# Pipeline shapes, tested against the untrimmed raw text: (pattern, kind, precision).
PIPELINE_SHAPES = [
    (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", "mdy2", "day"),
    (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "mdy4", "day"),
    (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "ymd", "day"),
    (r"\A([0-9]{4})-([0-9]{2})\z", "ym", "month"),
    (r"\A([0-9]{4})\z", "y", "year"),
]

# Helper shapes, tested against the cleaned text: one- or two-digit months and days.
HELPER_SHAPES = [
    (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", "mdy2", "day"),
    (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "mdy4", "day"),
    (r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", "ymd", "day"),
    (r"\A([0-9]{4})-([0-9]{1,2})\z", "ym", "month"),
    (r"\A([0-9]{4})\z", "y", "year"),
]

# Two-digit years up to this value belong to the 2000s, the others to the 1900s.
PIPELINE_PIVOT_YEAR = 69
HELPER_PIVOT_YEAR = 68


# Datetime patterns that read each shape once its digits are known to match.
_PATTERNS = {"mdy2": "M/d/yy", "mdy4": "M/d/yyyy", "ymd": "yyyy-M-d", "ym": "yyyy-M", "y": "yyyy"}


def _shape_date(c: Column, kind: str, pivot: int) -> Column:
    """The calendar date named by text of one shape, or NULL when it does not exist
    (February 30, month 13, year 0).  Two-digit years up to ``pivot`` are 20xx, the
    others 19xx."""
    parsed = F.try_to_date(c, _PATTERNS[kind])
    if kind == "mdy2":
        parsed = F.when(F.year(parsed) > 2000 + pivot, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(F.year(parsed) >= 1, parsed)


def pipeline_date_parts(c: str | Column) -> tuple[Column, Column, Column]:
    """(shape matched, date or NULL when impossible, precision label of the shape)."""
    c = col(c)
    matched = F.lit(False)
    date = F.lit(None).cast("date")
    precision = F.lit(None).cast("string")
    for pattern, kind, label in reversed(PIPELINE_SHAPES):
        hit = c.rlike(pattern)
        matched = hit | matched
        date = F.when(hit, _shape_date(c, kind, PIPELINE_PIVOT_YEAR)).otherwise(date)
        precision = F.when(hit, F.lit(label)).otherwise(precision)
    return F.coalesce(matched, F.lit(False)), date, precision


def pipeline_start_date(c: str | Column, strict: bool = True) -> tuple[Column, Column]:
    """Start date and precision under the pipeline rules.

    With ``strict`` a text that has a recognised shape but names no calendar date
    (``2021-02-30``, ``13/1/21``) fails the job, as publishing such a study would.
    Without it the date is NULL and the precision keeps the shape's label.
    """
    matched, date, precision = pipeline_date_parts(c)
    if strict:
        date = F.when(
            matched & date.isNull(),
            F.raise_error(F.concat(F.lit("impossible start date: "), col(c))).cast("date"),
        ).otherwise(date)
    return date, precision


def helper_start_date(c: str | Column, cleaned: bool = False) -> tuple[Column, Column]:
    """Start date and precision under the helper rules; impossible dates give NULLs.

    Pass ``cleaned=True`` when ``c`` already holds the scrubbed text (compute it once in
    its own column: the shapes refer to it many times).
    """
    s = col(c) if cleaned else scrub(c)
    # The shapes exclude each other, so the first (only) one that yields a date wins.
    parsed = [(F.when(s.rlike(pattern), _shape_date(s, kind, HELPER_PIVOT_YEAR)), label) for pattern, kind, label in HELPER_SHAPES]
    date = F.coalesce(*[d for d, _ in parsed])
    precision = F.coalesce(*[F.when(d.isNotNull(), F.lit(label)) for d, label in parsed])
    return date, precision


def file_delivery_date(file_name: str | Column) -> Column:
    """Delivery date encoded as eight digits after ``registry_export_`` in a file name."""
    digits = F.regexp_extract(col(file_name), r"registry_export_([0-9]{8})", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
