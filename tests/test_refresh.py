"""The full refresh publishes all tables together, keeps them on failure, and resumes."""

from __future__ import annotations

import os

import pytest

from studyloom.plans.curated import init_tables
from studyloom.sources.warehouse import Warehouse

HEADER = (
    "Organization Full Name,Organization Class,Responsible Party,Brief Title,Full Title,Overall Status,"
    "Start Date,Standard Age,Conditions,Primary Purpose,Interventions,Intervention Description,Study Type,"
    "Phases,Outcome Measure,Medical Subject Headings"
)

# Made-up export rows: (sponsor, title, start date, status, conditions, interventions, outcome).
ROWS = [
    ("Org A", "Trial A", "2024-03", "Completed", '"Cancer, Diabetes"', "Drug X", "Survival"),
    ("org a", " TRIAL A ", "2024-03", "Terminated", "Asthma", "Drug X", "Survival"),
    ("Org B", "Trial B", "1/2/99", "Recruiting", "", "Drug Y", ""),
    ("Org C", "Unknown", "2021-02-30", "Completed", "Orphan", "", ""),
]


def _write(folder, name, rows):
    lines = [HEADER]
    for org, title, date, status, cond, interv, outcome in rows:
        lines.append(f"{org},OTHER,SPONSOR,{title},,{status},{date},ADULT,{cond},TREATMENT,{interv},,INTERVENTIONAL,PHASE1,{outcome},")
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_refused_listing_is_not_an_empty_store(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    init_tables(spark, wh)
    published = wh.published()

    def refuse(*_):
        raise PermissionError("listing refused")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.read), "parquet", refuse)
        with pytest.raises(PermissionError):
            init_tables(spark, wh)
    assert wh.published() == published
