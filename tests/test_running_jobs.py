"""Jobs that keep running: read while records arrive, stopped, interrupted and started again."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyfold.operators import text as T
from keyfold.plans import clicks as PC
from keyfold.plans import weather as PW
from keyfold.sources.feeds import read_feed_stream
from keyfold.sources.sinks import BatchLog
from keyfold.streaming import clicks as SC
from keyfold.streaming import text as ST
from keyfold.streaming import weather as SW
from keyfold.streaming.runner import AVAILABLE_NOW, await_done
from tests.conftest import data_root
from tests.helpers import feed
from tests.sql_compare import same_rows
from tests.test_streaming import Interrupted, stage


def parquet(folder, *columns):
    return lambda spark, out: spark.read.parquet(f"{out}/{folder}").select(*columns)


def test_count_service_answers_while_both_jobs_run(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = SC.start_count_table(spark, out)
    assert SC.answer_total(spark, out).first()["clicks"] == 0
    stage(scratch, "click_feed", range(2), source)
    updates = SC.start_count_updates(read_feed_stream(spark, scratch, "click_feed"), out)
    try:
        for parts in (range(2), range(2, 5)):
            stage(scratch, "click_feed", parts, source)
            updates.processAllAvailable()
            table.processAllAvailable()
            same_rows(SC.answer_total(spark, out), PC.clicks_total(spark, scratch))
    finally:
        updates.stop()
        table.stop()


def test_counts_in_state_as_of_an_earlier_batch(spark, scratch):
    out = f"{scratch}/out"
    assert SC.counts_in_state(spark, out).count() == 0
    # Made-up clicks: the second delivery repeats one and adds two, one without a user.
    deliveries = [(["a", "a", "b"], [1, 2, 3]), (["a", "a", None], [2, 4, 5])]
    for keys, seqs in deliveries:
        clicks = feed(spark, ["click"] * 3, keys, seqs)
        clicks.coalesce(1).write.mode("append").parquet(f"{scratch}/click_feed.parquet")
        await_done(SC.start_click_counter(read_feed_stream(spark, scratch, "click_feed"), out, AVAILABLE_NOW))
    now = {r["user"]: r["clicks"] for r in SC.counts_in_state(spark, out).collect()}
    before = {r["user"]: r["clicks"] for r in SC.counts_in_state(spark, out, as_of=0).collect()}
    assert now == {"a": 3, "b": 1, None: 1} and before == {"a": 2, "b": 1}


def test_moderation_takes_words_and_limit(spark, scratch):
    # Made-up messages: one with a word listed here, one with a word of the default list, one too long.
    messages = feed(spark, ["buy gold now", "no spam", "a" * 21, "fine"])
    messages.write.parquet(f"{scratch}/text_feed.parquet")
    records = read_feed_stream(spark, scratch, "text_feed")
    await_done(ST.start_text_routing(records, f"{scratch}/out", words=["GOLD"], limit=20, trigger=AVAILABLE_NOW))
    routes = {r["seq"]: r["route"] for r in ST.routed_messages(spark, f"{scratch}/out").collect()}
    assert routes == {1: T.DEAD_LETTER, 2: T.CLEAN, 3: T.DEAD_LETTER, 4: T.CLEAN}


def test_relay_counts_survive_a_crash_between_its_writes(spark, scratch, monkeypatch):
    source = os.path.join(data_root(), "sf0.001")
    stage(scratch, "weather_feed", range(4), source)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = BatchLog.write

    def crash_before_counts(log, df, batch_id, partition_by=()):
        if log.path.endswith("batch_counts") and batch_id == 1:
            raise Interrupted
        return write(log, df, batch_id, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "write", crash_before_counts)
        with pytest.raises(Exception, match="Interrupted"):
            SW.run_weather_relay_stream(spark, scratch, out, max_files=1)
    relayed = SW.run_weather_relay_stream(spark, scratch, out, max_files=1)
    same_rows(relayed, PW.weather_relay(spark, scratch))
    counts = spark.read.parquet(f"{out}/batch_counts")
    assert counts.count() == 4
    assert counts.agg(F.sum("records")).first()[0] == relayed.count()
