"""Streaming jobs: several micro-batches, late copies, restarts and retried batches.

Each feed of the smallest data set is staged as several files in a new folder:
four consecutive slices plus a fifth file that replays the first slice's
records, so copies arrive in a later micro-batch.  Reading one file per trigger
gives five micro-batches; every streaming result must equal the batch job over
the same folder.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from keyfold.plans import clicks as PC
from keyfold.plans import text as PT
from keyfold.plans import weather as PW
from keyfold.plans.weather_sql import STATION_DAILY_SQL
from keyfold.sources.feeds import read_feed_stream
from keyfold.sources.sinks import BatchLog, KeyedTable
from keyfold.streaming import clicks as SC
from keyfold.streaming import orders as SO
from keyfold.streaming import text as ST
from keyfold.streaming import weather as SW
from tests.conftest import data_root
from tests.helpers import feed
from tests.sql_compare import assert_same_rows, same_rows

FEEDS = ["weather_feed", "text_feed", "order_feed", "click_feed", "count_changelog"]


def stage(folder: str, name: str, slices: range, source: str) -> None:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // 4)
    for i in slices:
        part = table.slice(i * step, step) if i < 4 else table.slice(0, step)
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(part, path)
        # The file source takes new files in modification-time order.
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


@pytest.fixture(scope="module")
def staged():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(data_root(), "sf0.001")
    for name in FEEDS:
        stage(folder, name, range(5), source)
    return folder


def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_station_averages_over_micro_batches(spark, staged):
    got = SW.run_station_averages_stream(spark, staged, out_dir(), max_files=1)
    same_rows(got, PW.station_averages(spark, staged))


def test_station_history_over_micro_batches(spark, staged):
    got = SW.run_station_history_stream(spark, staged, out_dir(), max_files=1)
    same_rows(got, PW.station_history(spark, staged))


def test_weather_append_streams(spark, staged):
    same_rows(SW.run_weather_hot_stream(spark, staged, out_dir(), 1), PW.weather_hot(spark, staged))
    same_rows(
        SW.run_weather_fahrenheit_stream(spark, staged, out_dir(), 1),
        PW.weather_fahrenheit(spark, staged),
    )


def test_relay_counts_each_record_once(spark, staged):
    out = out_dir()
    relayed = SW.run_weather_relay_stream(spark, staged, out, max_files=1)
    same_rows(relayed, PW.weather_relay(spark, staged))
    counts = spark.read.parquet(f"{out}/batch_counts")
    assert counts.count() == 5
    assert counts.agg({"records": "sum"}).first()[0] == relayed.count()


def test_restart_continues_from_checkpoint(spark):
    source = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = out_dir()
    stage(folder, "weather_feed", range(2), source)
    SW.run_station_averages_stream(spark, folder, out)
    stage(folder, "weather_feed", range(2, 5), source)
    got = SW.run_station_averages_stream(spark, folder, out)
    same_rows(got, PW.station_averages(spark, folder))
    history_out = out_dir()
    folder2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage(folder2, "weather_feed", range(3), source)
    SW.run_station_history_stream(spark, folder2, history_out)
    stage(folder2, "weather_feed", range(3, 5), source)
    same_rows(
        SW.run_station_history_stream(spark, folder2, history_out),
        PW.station_history(spark, folder2),
    )


def test_text_streams(spark, staged):
    same_rows(
        ST.run_uppercase_relay_stream(spark, staged, out_dir(), 1), PT.uppercase_relay(spark, staged)
    )
    same_rows(
        ST.run_text_normalize_stream(spark, staged, out_dir(), 1), PT.text_normalize(spark, staged)
    )
    same_rows(
        ST.run_text_routing_stream(spark, staged, out_dir(), max_files=1),
        PT.text_moderation(spark, staged),
    )
    same_rows(
        ST.run_text_routing_stream(spark, staged, out_dir(), lossless=True, max_files=1),
        PT.text_moderation_lossless(spark, staged),
    )


def test_station_table_follows_a_running_job(spark):
    source = os.path.join(data_root(), "sf0.001")
    folder, out = out_dir(), out_dir()
    stage(folder, "weather_feed", range(1), source)
    query = SW.start_station_averages(read_feed_stream(spark, folder, "weather_feed"), out)
    try:
        for parts in (range(0), range(1, 3), range(3, 5)):
            stage(folder, "weather_feed", parts, source)
            query.processAllAvailable()
            same_rows(SW.station_table(spark, out), PW.station_averages(spark, folder))
    finally:
        query.stop()


def test_order_settings_reach_the_stream(spark):
    folder, out = out_dir(), out_dir()
    feed(spark, ["Ann,60", "Ann,40", "Bob,80"]).write.parquet(f"{folder}/order_feed.parquet")
    records = read_feed_stream(spark, folder, "order_feed")
    SO.start_order_totals(
        records, out, "customer", {"availableNow": True}, threshold=50, tax_rate=0.5
    ).awaitTermination()
    got = {r["customer"]: r["total"] for r in SO.totals_table(spark, out, "customer").collect()}
    assert got == {"Ann": 90.0, "Bob": 120.0}


def test_daily_averages_over_micro_batches(spark, staged):
    got = SW.run_station_daily_stream(spark, staged, out_dir(), max_files=1)
    whole = SW.run_station_daily_stream(spark, os.path.join(data_root(), "sf0.001"), out_dir())
    same_rows(got, whole)
    assert_same_rows(whole, STATION_DAILY_SQL, os.path.join(data_root(), "sf0.001"))


def test_click_streams(spark, staged):
    same_rows(
        SC.run_clicks_per_user_stream(spark, staged, out_dir(), 1), PC.clicks_per_user(spark, staged)
    )
    same_rows(SC.run_clicks_total_stream(spark, staged, out_dir(), 1), PC.clicks_total(spark, staged))
    same_rows(SC.run_click_history_stream(spark, staged, out_dir(), 1), PC.click_history(spark, staged))
    same_rows(
        SC.run_changelog_stale_replays_stream(spark, staged, out_dir(), 1),
        PC.changelog_stale_replays(spark, staged),
    )
    same_rows(
        SC.run_changelog_latest_stream(spark, staged, out_dir(), 1),
        PC.changelog_latest(spark, staged),
    )
    same_rows(
        SC.run_click_count_service_stream(spark, staged, out_dir(), 1),
        PC.clicks_total(spark, staged),
    )


def test_retried_batch_changes_nothing(spark):
    out = out_dir()
    table = KeyedTable(f"{out}/t", key=["user"])
    first = spark.createDataFrame([("u1", 1), ("u2", 5)], "user string, clicks long")
    assert table.upsert(first, 0)
    assert not table.upsert(first, 0)
    table.upsert(spark.createDataFrame([("u1", 3)], "user string, clicks long"), 1)
    got = {r["user"]: r["clicks"] for r in table.current(spark, ["user", "clicks"]).collect()}
    assert got == {"u1": 3, "u2": 5}
    log = BatchLog(f"{out}/log")
    log.write(first, 4)
    log.write(first, 4)
    assert log.read(spark).count() == 2


def test_text_normalize_stream_restarts(spark):
    source = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = out_dir()
    stage(folder, "text_feed", range(2), source)
    ST.run_text_normalize_stream(spark, folder, out)
    stage(folder, "text_feed", range(2, 5), source)
    same_rows(ST.run_text_normalize_stream(spark, folder, out), PT.text_normalize(spark, folder))


def test_chained_click_service_restarts(spark):
    source = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = out_dir()
    stage(folder, "click_feed", range(2), source)
    first = SC.run_click_count_service_stream(spark, folder, out)
    same_rows(first, PC.clicks_total(spark, folder))
    stage(folder, "click_feed", range(2, 5), source)
    same_rows(SC.run_click_count_service_stream(spark, folder, out), PC.clicks_total(spark, folder))
    table = KeyedTable(f"{out}/counts", key=["user"], version="version")
    same_rows(table.current(spark, ["user", "clicks"]), PC.clicks_per_user(spark, folder))


def test_compacted_table_reads_the_same(spark):
    out = out_dir()
    plain = KeyedTable(f"{out}/plain", key=["user"], version="seq")
    compacted = KeyedTable(f"{out}/compacted", key=["user"], version="seq", compact_every=2)
    schema = "user string, clicks long, seq long, deleted boolean"
    # Made-up updates: u2 is deleted in batch 2 and comes back in batch 4.
    batches = [
        [("u1", 1, 1, False), ("u2", 1, 2, False)],
        [("u1", 2, 3, False)],
        [("u2", None, 4, True), ("u3", 5, 5, False)],
        [("u1", 1, 6, False)],
        [("u2", 9, 7, False)],
    ]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        plain.upsert(df, batch_id)
        compacted.upsert(df, batch_id)
        same_rows(compacted.current(spark, ["user", "clicks", "seq"]), plain.current(spark, ["user", "clicks", "seq"]))
    assert compacted._snapshot_id(spark, None) == 4
    got = {r["user"]: r["clicks"] for r in compacted.current(spark, ["user", "clicks"]).collect()}
    assert got == {"u1": 1, "u2": 9, "u3": 5}
    as_of_2 = {r["user"] for r in compacted.current(spark, ["user"], as_of=2).collect()}
    assert as_of_2 == {"u1", "u3"}


def test_copy_of_an_old_update_does_not_undo_a_delete(spark):
    table = KeyedTable(f"{out_dir()}/table", key=["user"], version="seq", compact_every=1)
    schema = "user string, clicks long, seq long, deleted boolean"
    # Made-up updates: u1 is set, deleted and then its first update arrives again.
    for batch_id, row in enumerate([("u1", 1, 1, False), ("u1", None, 5, True), ("u1", 1, 1, False)]):
        table.upsert(spark.createDataFrame([row], schema), batch_id)
    assert table.current(spark, ["user"]).count() == 0


class Interrupted(Exception):
    """Stands for a crash in this test."""


def test_interrupted_batch_leaves_one_row_per_record(spark, monkeypatch):
    """A batch is written but not committed, and its retry sums a hot key in another order."""
    log = BatchLog(f"{out_dir()}/rows")
    rows = [(seq, "hub", 0.1 * seq) for seq in range(50)]
    attempt = spark.createDataFrame(rows, "seq long, station string, total double")
    retry = attempt.withColumn("total", attempt["total"] + 1e-16 + attempt["seq"] * 1e-15)
    with monkeypatch.context() as patch:
        def crash(*_):
            raise Interrupted
        patch.setattr("keyfold.sources.sinks._file_system", crash)
        patch.setattr("keyfold.sources.sinks.path_exists", lambda *_: False)
        with pytest.raises(Interrupted):
            log.write(attempt, 0)
    assert not log.exists(spark)
    assert log.write(retry, 0)
    assert log.read(spark).count() == 50 and log.read(spark).select("seq").distinct().count() == 50


def test_reads_after_a_snapshot_look_at_later_batches_only(spark, monkeypatch):
    table = KeyedTable(f"{out_dir()}/table", key=["user"], compact_every=4)
    for batch_id in range(7):
        table.upsert(spark.createDataFrame([(f"u{batch_id % 3}", batch_id)], "user string, clicks long"), batch_id)
    looked_at = []
    batch_path = BatchLog.batch_path
    monkeypatch.setattr(BatchLog, "batch_path", lambda log, n: looked_at.append(n) or batch_path(log, n))
    monkeypatch.setattr(BatchLog, "read", None)
    got = {r["user"]: r["clicks"] for r in table.current(spark, ["user", "clicks"]).collect()}
    assert got == {"u0": 6, "u1": 4, "u2": 5} and set(looked_at) == {4, 5, 6, 7}
