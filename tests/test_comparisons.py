"""Studies set beside one another, against counts and loops over every pair or instant."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from studyloom.operators import timelines


def brute_scores(sets, total):
    counts = Counter(e for s in sets.values() for e in s)
    return {
        a: {b: sum(math.log(total / counts[e]) for e in s & other) for b, other in sets.items() if b != a and s & other}
        for a, s in sets.items()
    }


def random_sets():
    """Sets made up for the test: few very common elements, many rare ones, some equal sets."""
    pick = random.Random(1)
    sets = {f"k{i}": {f"e{int(pick.paretovariate(0.6)) % 400}" for _ in range(pick.randrange(1, 9))} for i in range(600)}
    return sets | {f"same{i}": {"e1", "e2", "e7"} for i in range(40)}


def moment(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_latest_state_before_an_event_equals_a_nested_loop(spark):
    pick = random.Random(5)
    events = [(pick.choice("xyz"), i, moment(pick.randrange(400))) for i in range(300)]
    states = [(pick.choice("xy"), (moment(pick.randrange(30, 400)), pick.choice("ab"), i % 3)) for i in range(60)]
    found = timelines.latest_before(
        spark.createDataFrame(events, "k string, id int, at timestamp_ntz"),
        spark.createDataFrame(states, "k string, s struct<since: timestamp_ntz, file: string, row: int>"),
        "k", "at", "s",
    )
    rows = {row["id"]: row["s"] and tuple(row["s"]) for row in found.collect()}
    assert rows == {i: max((s for key, s in states if key == k and s[0] <= at), default=None) for k, i, at in events}
