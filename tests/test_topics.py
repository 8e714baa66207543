"""The topic programs on small topics: partitions, micro-batches, restarts and copies change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from keyfold.sources.sinks import BatchLog
from keyfold.streaming import topics
from keyfold.streaming.runner import AVAILABLE_NOW, await_done

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
T0 = dt.datetime(2026, 6, 1)
# Messages, readings, orders and clicks made up for this test.
RECORDS = [
    ("text-input", "m1", " hello  world "), ("text-input", "m2", "buy spam now"), ("text-input", None, ""), ("text-input", "m3", "é" * 101),
    ("weather-data", None, "WS2,35,50"), ("weather-data", None, "WS2,40,45"), ("weather-data", None, "WS1,20,80"), ("weather-data", "k", "WS1,hot,1"),
    ("orders", None, "Ann,200"), ("orders", None, "Ann,200"), ("orders", None, "Jean-Luc,50"), ("orders", None, "none"),
    ("clicks", "u1", "click"), ("clicks", "u2", "click"), ("clicks", "u1", "click"), ("clicks", None, "click"),
]
EXPECTED = {
    ("text-clean", "m1", "HELLO WORLD"), ("text-dead-letter", "m2", "BUY SPAM NOW"), ("text-dead-letter", "m3", "É" * 101),
    ("station-averages", "WS2", "WS2 : Température Moyenne = 99.5°F, Humidité Moyenne = 47.5%"), ("costumer-total", "Ann-220.0", "440.0"),
    ("click-counts", "u1", "2"), ("click-counts", "u2", "1"), ("click-counts", None, "1"),
}


def placed(partitions: int) -> list[tuple]:
    """The records with their places; offsets repeat in every partition and topic."""
    next_offset, rows = {}, []
    for number, (topic, key, value) in enumerate(RECORDS):
        place = topic, number % partitions
        offset = next_offset[place] = next_offset.get(place, -1) + 1
        rows.append((*place, offset, T0, key and key.encode(), value.encode()))
    return rows


def text(value) -> str | None:
    return None if value is None else bytes(value).decode()


@pytest.mark.parametrize("partitions", [1, 5])
def test_output_topics(spark, partitions):
    folder, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows, published = placed(partitions), []

    def publish(batch) -> None:
        published.extend((row["topic"], text(row["key"]), text(row["value"])) for row in batch.collect())

    def run(part: list[tuple]) -> None:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topics")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/topics")
        await_done(topics.start_topic_programs(stream, out, AVAILABLE_NOW, publish=publish))

    run(rows[::2])
    run([*rows[1::2], *rows[:4]])  # after a restart, with copies of earlier records
    found = [(row["topic"], text(row["key"]), text(row["value"])) for row in topics.current_records(spark, out).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED, key=str)
    assert EXPECTED <= set(published)
    rejects = BatchLog(os.path.join(out, "rejects")).read(spark)
    assert {(row["topic"], row["value"]) for row in rejects.collect()} == {("weather-data", "WS1,hot,1"), ("orders", "none")}


def test_moderation_settings_and_no_output(spark):
    folder, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert topics.current_records(spark, out).count() == 0
    spark.createDataFrame(placed(1)[:4], SCHEMA).write.parquet(f"{folder}/topics")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/topics")
    await_done(topics.start_topic_programs(stream, out, AVAILABLE_NOW, words=["WORLD"], limit=200))
    found = {(row["topic"], text(row["key"])) for row in topics.current_records(spark, out).collect()}
    assert found == {("text-dead-letter", "m1"), ("text-clean", "m2"), ("text-clean", "m3")}
