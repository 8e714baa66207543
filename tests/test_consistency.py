"""Jobs that answer the same question two ways agree on the generated and odd feeds.

A history's last row per key is the key's aggregate; per-user counts add up to
the global count; the stale replays of a changelog are the updates that lower
the count the key's previous update set.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyfold.plans import clicks as C
from keyfold.plans import weather as W
from tests.conftest import data_root
from tests.sql_compare import same_rows


def last_per_key(history, key, columns):
    carried = F.struct(*[F.col(c) for c in columns])
    return history.groupBy(key).agg(F.max_by(carried, "seq").alias("_l")).select(key, "_l.*")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


def test_station_history_ends_at_station_averages(spark, source):
    columns = ["n", "temp_avg_f", "humidity_avg", "report"]
    got = last_per_key(W.station_history(spark, source), "station", columns)
    same_rows(got, W.station_averages(spark, source).select("station", *columns))


def test_click_history_and_counts_agree(spark, source):
    per_user = C.clicks_per_user(spark, source)
    got = last_per_key(C.click_history(spark, source), "user", ["clicks"])
    same_rows(got, per_user.select("user", "clicks"))
    total = C.clicks_total(spark, source).first()["clicks"]
    assert per_user.agg(F.sum("clicks")).first()[0] == total


def test_stale_replays_lower_a_live_count(spark, source):
    stale = C.changelog_stale_replays(spark, source)
    assert stale.filter(~(F.col("count") < F.col("previous"))).count() == 0
    assert stale.select("seq").distinct().count() == stale.count()
