"""Reports over five made-up studies, with rows worked out by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

import studyloom.jobs as jobs
from studyloom.schemas import STAGING_COLUMNS

FIELDS = (
    "brief_title organization_full_name organization_class overall_status start_date_raw standard_age_raw phases_raw "
    "conditions_raw outcome_measure_raw"
).split()
STUDIES = [
    ("T0", "Org A", "INDUSTRY", "Completed", "2020-01-05", "Adult, Older Adult", "PHASE1, PHASE2", "Flu, Cold", "Pain"),
    ("T1", "Org A", "INDUSTRY", "Terminated", "2020-02-05", "ADULT", "PHASE2", "Flu, Cold", "Pain"),
    ("T2", "Org B", "INDUSTRY", "Completed", "2021-01-05", None, None, "Flu, Cold, Gout", "Pain"),
    ("T3", "Org C", None, "Withdrawn", "2021-03-01", "child", "PHASE1", "Flu", "Sleep"),
    ("T4", "Org C", None, None, "2023-03-01", "Child, ,Child", "NA", "Gout", None),
]
EXPECTED = {
    "completion_by_org_class": [("INDUSTRY", 3, 2, 1, Decimal("0.6667")), (None, 2, 0, 1, Decimal("0.0000"))],
    "sponsor_leaderboard": [("INDUSTRY", "Org A", 2, 1, 2 / 3), ("INDUSTRY", "Org B", 1, 2, 1 / 3), (None, "Org C", 2, 1, 1.0)],
    "condition_cooccurrence": [("Cold", "Flu", 3)],
    "age_group_distribution": [("ADULT", 2), ("OLDER ADULT", 1), ("CHILD", 2), (None, 1)],
    "studies_by_single_phase": [("PHASE1", 2), ("PHASE2", 2), (None, 2)],
    "top_outcome_measures": [("Pain", 3, 1), ("Sleep", 1, 2)],
    "organization_yearly_activity": [
        ("INDUSTRY", 2020, 2, 0, None),
        ("INDUSTRY", 2021, 1, 2, -0.5),
        (None, 2021, 1, 0, None),
        (None, 2023, 1, 0, None),
    ],
    "condition_trends": [
        ("Flu", 2020, 2, 1.0, 2),
        ("Flu", 2021, 2, 1.0, 0),
        ("Cold", 2020, 2, 1.0, 2),
        ("Cold", 2021, 1, 0.5, -1),
        ("Gout", 2021, 1, 0.5, 1),
        ("Gout", 2023, 1, 1.0, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="studyloom-reports-")
    rows = []
    for number, study in enumerate(STUDIES):
        values = dict.fromkeys(STAGING_COLUMNS) | dict(zip(FIELDS, study))
        values |= {"row_num": number, "source_file_name": "registry_export_20230101.csv"}
        rows.append(tuple(values[c] for c in STAGING_COLUMNS))
    schema = ", ".join(f"{c} {'long' if c == 'row_num' else 'string'}" for c in STAGING_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/study_records.parquet")
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(EXPECTED[name], key=repr)
