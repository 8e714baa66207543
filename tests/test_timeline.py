"""The timeline of every station: late readings, copies and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from keyfold.plans.weather_sql import STATION_TIMELINE_SQL
from keyfold.sources.feeds import FEED_SCHEMA, read_feed_stream
from keyfold.streaming import timeline
from keyfold.streaming.runner import AVAILABLE_NOW, await_done
from tests.conftest import data_root
from tests.sql_compare import assert_same_rows
from tests.test_streaming import out_dir, stage


def test_timeline_over_restarts_matches_reference(spark):
    source, folder, out = os.path.join(data_root(), "sf0.001"), out_dir(), out_dir()
    for parts in (range(2, 4), range(2)):  # the earlier readings arrive last
        stage(folder, "weather_feed", parts, source)
        found = timeline.run_station_timeline_stream(spark, folder, out, max_files=1)
    assert_same_rows(found, STATION_TIMELINE_SQL, source)


@pytest.mark.parametrize("slot_minutes", [1, 100_000])
def test_late_reading_corrects_the_rows_after_it(spark, slot_minutes):
    folder, out = out_dir(), out_dir()
    assert timeline.timeline(spark, out).count() == 0
    at = lambda hour: dt.datetime(2026, 6, 1, hour)
    arrivals = [[(1, at(10), None, "WS2,35,50"), (2, at(12), None, "WS2,40,45")], [(3, at(11), None, "WS2,30,70"), (1, at(10), None, "WS2,35,50")]]
    for rows in arrivals:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/weather_feed.parquet")
        stream = read_feed_stream(spark, folder, "weather_feed")
        await_done(timeline.start_station_timeline(stream, out, AVAILABLE_NOW, slot_minutes))
    found = sorted((row["ts"].hour, row["n"], row["temp_avg_f"], row["humidity_avg"]) for row in timeline.timeline(spark, out).collect())
    assert found == [(10, 1, 95.0, 50.0), (11, 2, 90.5, 60.0), (12, 3, 95.0, 55.0)]
