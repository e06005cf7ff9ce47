"""Jobs without a SQL statement, checked against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from studyloom.functions import dates
from studyloom.plans import quality

from .golden import staging_from

PLACEHOLDERS = {"", "unknown", "na", "n/a", "none", "null"}
SPACE = re.compile(r"[\s\x1c-\x1f]+")


def _scrub(v):
    if v is None:
        return None
    s = SPACE.sub(" ", v).strip()
    return None if s.lower() in PLACEHOLDERS else s


def _pipeline_key(t, o, d):
    parts = [(x or "").strip(" ").lower() for x in (t, o, d)]
    return hashlib.md5("||".join(parts).encode()).hexdigest()


def _helper_key(t, o, d):
    parts = [(_scrub(x) or "").lower() for x in (t, o, d)]
    return hashlib.md5("||".join(parts).encode()).hexdigest()


def _helper_date(raw):
    s = _scrub(raw)
    if s is None:
        return None
    for pattern, fmt in [
        (r"\d{1,2}/\d{1,2}/\d{2}", "%m/%d/%y"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        (r"\d{4}-\d{1,2}", "%Y-%m"),
        (r"\d{4}", "%Y"),
    ]:
        if re.fullmatch(pattern, s, re.ASCII):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def test_validate_and_quarantine_rules(spark):
    # Made-up rows, each breaking exactly one rule.
    staging = staging_from(
        spark,
        [
            (0, "Fine", "Org", "2020-01-05", "Completed", None, None, None),
            (1, "n/a", "Org", "2020", "Completed", None, None, None),
            (2, "T" * 301, "Org", "2020", "Completed", None, None, None),
            (3, "Bad date", "Org", "2021-02-30", "Completed", None, None, None),
            (4, "Bad shape", "Org", " 2020", "Completed", None, None, None),
            (5, "Bad status", "Org", "2020", "Finished", None, None, None),
        ],
    ).withColumn("phases_raw", F.when(F.col("row_num") == 0, "PHASE1, PHASE9"))
    codes = spark.createDataFrame(
        [
            (1, "overall_status", "COMPLETED", "Completed", True),
            (2, "phase", "PHASE1", "Phase1", False),
        ],
        "code_id long, domain string, code string, label string, is_terminal boolean",
    )
    violations, passed = quality.validate_and_quarantine(staging, codes)
    got = sorted((r["row_num"], r["rule"]) for r in violations.collect())
    assert got == [
        (0, "bad_phase"),
        (1, "missing_title"),
        (2, "long_title"),
        (3, "bad_start_date"),
        (4, "bad_start_date"),
        (5, "bad_overall_status"),
    ]
    assert passed.count() == 0


def test_file_date_parsing_matches_python(spark):
    df = spark.createDataFrame([("registry_export_20250131_000_1.csv",)], "f string")
    assert df.select(dates.file_delivery_date("f")).first()[0] == dt.date(2025, 1, 31)
