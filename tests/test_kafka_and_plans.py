"""Kafka decoding and encoding, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

from keyfold.plans import clicks as PC
from keyfold.plans import text as PT
from keyfold.plans import weather as PW
from keyfold.sources import kafka


def test_kafka_rows_decode_to_a_feed(spark):
    rows = [
        (bytearray(b"u1"), bytearray("café".encode()), 0, 5, dt.datetime(2026, 6, 1)),
        (None, bytearray(b"click"), 3, 7, dt.datetime(2026, 6, 1)),
    ]
    raw = spark.createDataFrame(
        rows, "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    got = kafka.records(raw).orderBy("seq").collect()
    assert [(r["seq"], r["key"], r["value"]) for r in got] == [
        (5, "u1", "café"),
        ((3 << 47) | 7, None, "click"),
    ]
    out = kafka.kafka_records(spark.createDataFrame([("u1", 3)], "user string, n long"), "user", "n")
    assert out.collect()[0].asDict() == {"key": "u1", "value": "3"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark, sf0001):
    for df in (
        PW.station_sums(spark, sf0001),
        PW.station_history(spark, sf0001),
        PT.text_rule_flags(spark, sf0001),
        PC.click_history(spark, sf0001),
        PC.changelog_stale_replays(spark, sf0001),
    ):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_text_pipeline_shuffles_once(spark, sf0001):
    plan = plan_text(PT.text_rule_flags(spark, sf0001))
    assert plan.count("Exchange") == 1


def test_station_sums_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(PW.station_sums(spark, sf0001))
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_histories_combine_copies_before_shuffling_by_key(spark, sf0001):
    # Every shuffle of whole records by seq sits on a map-side distinct, so a
    # record delivered many times leaves each map task once.
    for df in (PC.click_history(spark, sf0001), PC.changelog_stale_replays(spark, sf0001)):
        lines = plan_text(df).splitlines()
        by_seq = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(seq#" in line]
        assert by_seq
        for i in by_seq:
            assert "HashAggregate(keys=[seq#" in lines[i + 1]
            assert "functions=[]" in lines[i + 1]
