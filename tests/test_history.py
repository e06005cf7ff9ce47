"""Loads in turn: what is published, kept and removed, also if the clean-up stops halfway."""

import csv
import datetime as dt
import os

import pytest
from studyloom.schemas import DISPLAY_HEADERS
from studyloom.sources.warehouse import Warehouse


def export(folder, rows, headers=tuple(DISPLAY_HEADERS)):
    os.makedirs(folder)
    with open(f"{folder}/export.csv", "w", newline="") as file:
        csv.writer(file).writerows([headers, *[[f"cell {i}"] * len(headers) for i in range(rows)]])
    return folder


def readable(warehouse, run):
    return os.path.exists(warehouse.location(run, "staging"))


def test_runs_of_others_are_never_removed(spark, scratch_dir):
    with pytest.raises(ValueError):
        Warehouse(spark, scratch_dir).remove_run("somebody-else")
