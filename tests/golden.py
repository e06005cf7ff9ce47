"""A twelve-row staging table whose curated results are worked out by hand.

The rows are made up for the tests; each one exercises a cleaning or deduplication rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyloom.schemas import STAGING_COLUMNS

# row_num, brief_title, organization_full_name, start_date_raw, overall_status,
# conditions_raw, interventions_raw, outcome_measure_raw
GOLDEN_ROWS = [
    (0, "Trial A", "Org A", "2024-03", "Completed", "Cancer, Diabetes, Cancer", "Drug X, Drug Y", "Overall  survival"),
    (1, " TRIAL A ", "org a", "2024-03", "Terminated", "cancer,Asthma", "Drug X, Drug Y", "Overall survival"),
    (2, "Unknown", "Org B", "2021-02-30", "Completed", "Orphan", "Drug X, Drug Y", "Dropped"),
    (3, "Trial B", "Unknown", "10/18/21", "not  yet recruiting", "Cancer,,n/a", "Drug X, Drug Y", "none"),
    (4, "Trial C", "  ", "1/2/69", "UNKNOWN", None, "Drug X, Drug Y", "\tPain, at rest"),
    (5, "Trial D", "Org A", "1/2/1999", "completed", "Diabetes, Type 2", "Drug X", None),
    (6, "Trial E", "Org A", " 2020", "Completed", "NA", "Drug X", None),
    (7, "Trial F", "Org A", "2024-3-5", "Recruiting", None, "Drug X", None),
    (8, "Trial G", None, "2020", "Recruiting", None, "Drug X", None),
    (9, "Trial  A", "Org A", "2024-03", "Recruiting", None, "Drug X", None),
    (10, "Trial H", "Org A", "2020-02-29", "Recruiting", None, "Drug X", None),
    (11, "Trial I", "Org A", "12/31/99", "Recruiting", None, "Drug X", None),
]


def staging_from(spark: SparkSession, rows, file_name: str = "golden.csv") -> DataFrame:
    """Staging rows from tuples of (row_num, title, org, date, status, conditions, interventions, outcome)."""
    full = []
    for r in rows:
        row_num, title, org, date, status, conditions, interventions, outcome = r
        values = {c: None for c in STAGING_COLUMNS}
        values.update(
            row_num=row_num,
            brief_title=title,
            organization_full_name=org,
            start_date_raw=date,
            overall_status=status,
            conditions_raw=conditions,
            interventions_raw=interventions,
            outcome_measure_raw=outcome,
            source_file_name=file_name,
        )
        full.append(tuple(values[c] for c in STAGING_COLUMNS))
    schema = ", ".join(["row_num long"] + [f"{c} string" for c in STAGING_COLUMNS[1:]])
    return spark.createDataFrame(full, schema)


def golden_staging(spark: SparkSession) -> DataFrame:
    return staging_from(spark, GOLDEN_ROWS)
