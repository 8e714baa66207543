"""The text, weather, order and click programs as one job from topics to topics.

The job takes any stream with the columns of Spark's Kafka source (topic, partition, offset,
timestamp, key, value), in which several topics may be mixed.  A record is known by its
topic, partition and offset, so a copy that is delivered again changes nothing.  Every
program reads one topic and writes others:

================  ==================  =====================================================
input             output              records
================  ==================  =====================================================
``text-input``    ``text-clean``      each clean message, normalised
``text-input``    ``text-dead-letter``  each message that breaks a rule, normalised
``weather-data``  ``station-averages``  per station its report, again whenever it changes
``orders``        ``costumer-total``  per label its total, again whenever it changes
``clicks``        ``click-counts``    per user the number of clicks, again whenever it changes
================  ==================  =====================================================

All records that a micro-batch writes, whatever their topic, are committed together in the batch
log ``<out>/topics``; weather and order records that cannot be parsed go to
``<out>/rejects``.  ``publish`` may pass the committed records on, for example to Kafka.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.text import BLOCKED_WORDS, MAX_LENGTH
from keyfold.operators import clicks as C
from keyfold.operators import orders as O
from keyfold.operators import text as T
from keyfold.operators import weather as W
from keyfold.sources.sinks import BATCH_COLUMN, BatchLog
from keyfold.streaming.history import RunningSums
from keyfold.streaming.runner import checkpoint, start_each_batch
from keyfold.streaming.weather import running_averages

TEXT_INPUT, WEATHER_DATA, ORDERS, CLICKS = "text-input", "weather-data", "orders", "clicks"
TEXT_CLEAN, TEXT_DEAD_LETTER = "text-clean", "text-dead-letter"
STATION_AVERAGES, ORDER_TOTALS, CLICK_COUNTS = "station-averages", "costumer-total", "click-counts"
#: Output topics in which only each key's latest record counts.
COMPACTED = (STATION_AVERAGES, ORDER_TOTALS, CLICK_COUNTS)
#: The place of an input record in its topic; it takes the part of ``seq`` in the operators.
POSITION = "struct<partition:int,offset:bigint>"
RECORD_SCHEMA = f"topic string, source {POSITION}, key binary, value binary, batch_id int"


def output_records(df: DataFrame, topic: Column | str, key: str, value: str, source: Column | None = None) -> DataFrame:
    """Rows of an output topic: topic, source (place of the one record it came from), key and value as bytes."""
    name = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(
        name.alias("topic"),
        (F.lit(None) if source is None else source).cast(POSITION).alias("source"),
        F.col(key).cast("string").cast("binary").alias("key"),
        F.col(value).cast("string").cast("binary").alias("value"),
    )


def start_topic_programs(
    records: DataFrame,
    out: str,
    trigger: Mapping | None = None,
    words: Sequence[str] = BLOCKED_WORDS,
    limit: int = MAX_LENGTH,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start all programs over ``records``; started again with the same ``out``, they go on where they stopped.

    ``words`` and ``limit`` are the settings of the moderation.  ``publish`` gets the rows (topic, key,
    value) of every committed micro-batch.  After a crash it may get those of the last one again.
    """
    outputs, rejected = BatchLog(f"{out}/topics"), BatchLog(f"{out}/rejects")
    stations = running_averages(f"{out}/stations", ["station"])
    labels = RunningSums(f"{out}/labels", ["label"], ["n", "total"], O.with_total_text)
    users = RunningSums(f"{out}/users", ["user"], ["clicks"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            def feed(topic: str) -> DataFrame:
                return batch.filter(F.col("topic") == topic).drop("topic")

            readings, orders = W.classify_readings(feed(WEATHER_DATA)), O.classify_orders(feed(ORDERS))
            rejects = [(WEATHER_DATA, W.rejects(readings)), (ORDERS, O.rejects(orders))]
            rejected.write(union([df.withColumn("topic", F.lit(topic)) for topic, df in rejects]), batch_id)
            stations.add(W.station_totals(W.accepted_readings(readings)), batch_id)
            taxed = O.taxed_orders(O.large_orders(O.order_lines(orders)))
            labels.add(O.totals(taxed, "label").select("label", "n", "total"), batch_id)
            users.add(C.clicks_per_user(feed(CLICKS)), batch_id)
            messages = T.moderate(T.rule_flags(feed(TEXT_INPUT), words, limit))
            route = F.when(F.col("route") == T.CLEAN, TEXT_CLEAN).otherwise(TEXT_DEAD_LETTER)
            written = [
                output_records(messages, route, "key", "text", F.col("seq")),
                output_records(stations.changed(spark, batch_id), STATION_AVERAGES, "station", "report"),
                output_records(labels.changed(spark, batch_id), ORDER_TOTALS, "label", "total_text"),
                output_records(users.changed(spark, batch_id), CLICK_COUNTS, "user", "clicks"),
            ]
            outputs.write(union(written), batch_id)
        finally:
            batch.unpersist()
        if publish is not None:
            publish(outputs.read_batch(spark, batch_id).select("topic", "key", "value"))

    feeds = records.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic",
        F.struct(F.col("partition").cast("int"), F.col("offset").cast("long")).cast(POSITION).alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    return start_each_batch(feeds, handle, checkpoint(out, "topics"), trigger)


def union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def topic_records(spark: SparkSession, out: str) -> DataFrame:
    """Every record that the job has written: topic, source, key, value and batch_id."""
    log = BatchLog(f"{out}/topics")
    return log.read(spark) if log.exists(spark) else spark.createDataFrame([], RECORD_SCHEMA)


def current_records(spark: SparkSession, out: str) -> DataFrame:
    """The output topics after compaction: topic, source, key, value.

    Of the topics in ``COMPACTED`` each key's latest record is left, found by a hash aggregate
    with map-side combining; the others keep all records.
    """
    records = topic_records(spark, out)
    compacted = F.col("topic").isin(*COMPACTED)
    latest = records.filter(compacted).groupBy("topic", "key").agg(F.max_by("value", BATCH_COLUMN).alias("value"))
    single = records.filter(~compacted).select("topic", "source", "key", "value")
    return single.unionByName(latest.withColumn("source", F.lit(None).cast(POSITION)))
