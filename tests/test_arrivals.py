"""Lateness and point-in-time counts, with rows cut into few and into many buckets."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from keyfold.operators.arrivals import counts_as_of, late_counts
from keyfold.operators.running import Buckets
from keyfold.plans.clicks import click_counts_as_of
from keyfold.plans.clicks_sql import CLICK_COUNTS_AS_OF_SQL
from keyfold.plans.lateness import feed_lateness
from keyfold.plans.lateness_sql import FEED_LATENESS_SQL
from tests.conftest import data_root
from tests.sql_compare import assert_same_rows

T0 = dt.datetime(2026, 6, 1, 10)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_jobs_match_reference_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same_rows(feed_lateness(spark, folder), FEED_LATENESS_SQL, folder)
    assert_same_rows(click_counts_as_of(spark, folder), CLICK_COUNTS_AS_OF_SQL, folder)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_late_records(spark, width):
    rows = [(seq, at(m)) for seq, m in enumerate([0, 5, 4, 3, 3, 5, 6, 1], 1)]
    rows += [rows[2]] * 4
    found = late_counts(spark.createDataFrame(rows, "seq long, ts timestamp"), [1, 2, 60], Buckets(width, 1)).collect()
    # Late by 1, 2, 2 and 5 minutes; exactly as late as the waiting time does not count.
    assert [tuple(row) for row in found] == [(1, 8, 3), (2, 8, 1), (60, 8, 0)]
    empty = spark.createDataFrame([], "seq long, ts timestamp")
    assert [tuple(row) for row in late_counts(empty, [5]).collect()] == [(5, 0, 0)]


@pytest.mark.parametrize("width", [1, 90_000_000, 1 << 60])
def test_counts_as_of_a_click(spark, width):
    made = random.Random(7)
    updates = [(seq, at(made.randrange(60)), made.choice(["u", "v", None]), made.choice([None, seq])) for seq in range(1, 80)]
    clicks = [(seq, at(made.randrange(-5, 65)), made.choice(["u", "u", "v", "w", None])) for seq in range(200)]
    found = counts_as_of(
        spark.createDataFrame([*clicks, clicks[3]], "seq long, ts timestamp, user string"),
        spark.createDataFrame([*updates, updates[5]], "seq long, ts timestamp, user string, count long"),
        Buckets(width, 5),
    ).collect()
    expected = []
    for seq, ts, user in clicks:
        known = [(u[0], u[3]) for u in updates if u[2] == user and user is not None and u[1] <= ts]
        update_seq, count = max(known) if known else (None, None)
        expected.append((seq, ts, user, count, update_seq))
    assert sorted(map(tuple, found)) == sorted(expected)
