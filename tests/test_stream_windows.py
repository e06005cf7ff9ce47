"""Streaming sessions and outcome watch against loops over all events, with restarts and repeated deliveries."""

import datetime as dt
import os
import random

from studyloom.schemas import CHANGE_SCHEMA
from studyloom.streaming import outcome_watch


def deliver(spark, rows, schema, folder, parts, run):
    """The rows in order, in as many deliveries, each with some rows of the one before again."""
    size = -(-len(rows) // parts)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[max(0, start - 3) : start + size], schema).write.mode("append").parquet(folder)
        run()


def test_outcome_changes_equal_a_loop_over_all_pairs(spark, scratch_dir):
    pick, start = random.Random(4), dt.datetime(2024, 1, 1)
    events = []
    for i in range(160):
        changed = start + dt.timedelta(days=pick.randrange(150))
        received = changed + dt.timedelta(days=pick.choice([0, 0, 1, 30, 31]), minutes=0)
        row = dict.fromkeys(CHANGE_SCHEMA.fieldNames())
        row |= {"change_id": i, "brief_title": pick.choice(["A", "B", " b "]), "action": pick.choice(["UPSERT", " update ", "DELETE"])}
        row |= {"overall_status": pick.choice([None, "on hold"]), "outcome_measure_raw": pick.choice([None, "n/a", "New  outcome"])}
        events.append(row | {"changed_at": changed if i % 20 else None, "received_at": received})
    events.sort(key=lambda e: e["received_at"])
    usable = [
        e for e in events if e["changed_at"] and e["received_at"] - e["changed_at"] <= dt.timedelta(days=30) and e["action"] != "DELETE"
    ]
    expected = {
        (a["change_id"], b["change_id"])
        for a in usable
        for b in usable
        if a["overall_status"]
        and b["outcome_measure_raw"] == "New  outcome"
        and a["brief_title"].strip().lower() == b["brief_title"].strip().lower()
        and dt.timedelta() < b["changed_at"] - a["changed_at"] <= dt.timedelta(days=30)
    }
    folder, table, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "checkpoint"))
    rows = [tuple(e[name] for name in CHANGE_SCHEMA.fieldNames()) for e in events]
    deliver(spark, rows, CHANGE_SCHEMA, folder, 3, lambda: outcome_watch.outcome_changes(spark, folder, table, checkpoint))
    found = spark.read.parquet(table).collect()
    assert expected and {(r["status_change_id"], r["outcome_change_id"]) for r in found} == expected and len(found) == len(expected)
    assert {(r["overall_status"], r["outcome_measure"]) for r in found} == {("ON_HOLD", "New outcome")}
