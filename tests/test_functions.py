"""Column expressions of both rule sets, one value at a time, through real DataFrames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from studyloom.functions import cleaning, dates, keys


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_squish_collapses_unicode_whitespace(spark):
    assert one(spark, cleaning.squish, "  hello   world  ") == "hello world"
    assert one(spark, cleaning.squish, "\ta  b\u001c　c\n") == "a b c"
    assert one(spark, cleaning.squish, " \t ") == ""
    assert one(spark, cleaning.squish, None) is None


def test_scrub_and_standardize(spark):
    assert one(spark, cleaning.scrub, "Unknown") is None
    assert one(spark, cleaning.scrub, " N/A ") is None
    assert one(spark, cleaning.scrub, " Completed ") == "Completed"
    assert one(spark, cleaning.scrub, "TBD") == "TBD"
    assert one(spark, cleaning.standardize, "not yet recruiting") == "NOT_YET_RECRUITING"
    assert one(spark, cleaning.standardize, "not  yet recruiting") == "NOT_YET_RECRUITING"
    assert one(spark, cleaning.standardize, "PHASE1, PHASE2") == "PHASE1,_PHASE2"


def test_pipeline_rules_keep_inner_spacing_and_tabs(spark):
    assert one(spark, cleaning.category_code, "not  yet recruiting") == "NOT__YET_RECRUITING"
    assert one(spark, cleaning.category_code, "UNKNOWN") is None
    assert one(spark, cleaning.category_code, "na") is None
    assert one(spark, cleaning.clean_free_text, "\tPain,  at\nrest ") == " Pain, at rest"
    assert one(spark, cleaning.blank_to_null, "  ") is None
    assert one(spark, cleaning.blank_to_null, "Unknown") == "Unknown"
    assert one(spark, cleaning.placeholder_to_null, " ADULT ") == "ADULT"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("10/18/21", (dt.date(2021, 10, 18), "day")),
        ("2024-03", (dt.date(2024, 3, 1), "month")),
        ("Unknown", (None, None)),
        ("1/2/68", (dt.date(2068, 1, 2), "day")),
        ("1/2/69", (dt.date(1969, 1, 2), "day")),
        (" 2020", (dt.date(2020, 1, 1), "year")),
        ("2024-3-5", (dt.date(2024, 3, 5), "day")),
        ("0000", (None, None)),
        ("2021-02-30", (None, None)),
        ("13/1/21", (None, None)),
        ("March 2021", (None, None)),
        ("2020\n", (dt.date(2020, 1, 1), "year")),
    ],
)
def test_helper_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    d, p = dates.helper_start_date("v")
    assert tuple(df.select(d, p).first()) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1/2/69", (dt.date(2069, 1, 2), "day")),
        ("1/2/70", (dt.date(1970, 1, 2), "day")),
        ("12/31/99", (dt.date(1999, 12, 31), "day")),
        ("1/2/1999", (dt.date(1999, 1, 2), "day")),
        (" 2020", (None, None)),
        ("2024-3-5", (None, None)),
        ("2020", (dt.date(2020, 1, 1), "year")),
        ("2020-02-29", (dt.date(2020, 2, 29), "day")),
        ("2024-03\n", (None, None)),
    ],
)
def test_pipeline_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    d, p = dates.pipeline_start_date("v")
    assert tuple(df.select(d, p).first()) == expected


def test_pipeline_impossible_date_fails_strictly_and_nulls_leniently(spark):
    df = spark.createDataFrame([("2021-02-30",)], "v string")
    d, p = dates.pipeline_start_date("v", strict=False)
    assert tuple(df.select(d, p).first()) == (None, "day")
    d, _ = dates.pipeline_start_date("v", strict=True)
    with pytest.raises(Exception, match="impossible start date"):
        df.select(d).collect()


def test_term_list(spark):
    cases = [
        ("Cancer, Diabetes, Cancer", ["Cancer", "Diabetes"]),
        ("Cancer,cancer,Flu,Cancer", ["Cancer", "Flu"]),
        (None, []),
        ("Unknown", []),
        ("a,,NA, b  c ", ["a", "b c"]),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r["i"]: r["out"] for r in cleaning.with_term_list(df, "v", "out").collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_keys(spark):
    df = spark.createDataFrame(
        [("Trial A", "Org A", "2024-03"), (" TRIAL  A ", "org a", "2024-03"), ("Trial A", "Unknown", "2024-03")],
        "t string, o string, d string",
    )
    helper = [r[0] for r in df.select(keys.helper_key("t", "o", "d")).collect()]
    assert helper[0] == helper[1] == "42c5bceca976fa03f38636d41a5d18e1"
    pipeline = [r[0] for r in df.select(keys.pipeline_key("t", "o", "d")).collect()]
    assert pipeline[0] == "42c5bceca976fa03f38636d41a5d18e1"
    assert pipeline[1] != pipeline[0]  # inner double space is kept by the pipeline rules
    assert helper[2] != pipeline[2]  # 'Unknown' counts as '' only under the helper rules


def test_file_delivery_date(spark):
    df = spark.createDataFrame([("registry_export_20240131_000_0001.csv",), ("other.csv",)], "f string")
    assert [r[0] for r in df.select(dates.file_delivery_date("f")).collect()] == [dt.date(2024, 1, 31), None]
