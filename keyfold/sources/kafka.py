"""Kafka topics as feeds and as sinks.

A topic read with Spark's Kafka source has binary ``key`` and ``value`` columns
plus ``partition``, ``offset`` and ``timestamp``.  :func:`records` turns it into
the feed layout (seq, ts, key, value).  Offsets order records within one
partition only, so ``seq`` packs the partition above the offset: it identifies a
record of the topic and orders it within its partition, which is what the
latest-value table of a changelog keyed by partition needs.  A feed is one topic:
two topics would share ids, so each is read as a feed of its own.

Writing goes the other way: :func:`kafka_records` casts a key and a value column
to the string pair the Kafka sink expects.  Reading and writing need the Spark
Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Bits of seq that hold the offset; the partition number takes the 16 bits above them.
OFFSET_BITS = 47
PARTITION_BITS = 16


def seq_of(partition: Column, offset: Column) -> Column:
    """A record id that orders records within a partition: partition << 47 | offset.

    A partition or offset that does not fit its bits stops the job, since its id could be
    that of another record.
    """
    fits = (partition < F.lit(1 << PARTITION_BITS)) & (offset < F.lit(1 << OFFSET_BITS))
    packed = F.shiftleft(partition.cast("long"), OFFSET_BITS).bitwiseOR(offset.cast("long"))
    message = F.lit("partition or offset too large for a record id")
    return F.when(fits, packed).otherwise(F.raise_error(message).cast("long"))


def records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows as a feed: seq, ts, key and value as strings."""
    return kafka_rows.select(
        seq_of(F.col("partition"), F.col("offset")).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """One topic as a streaming feed, from the earliest offset unless told otherwise."""
    if "," in topic:
        raise ValueError(f"one topic makes a feed, not several: {topic!r}")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return records(reader.load())


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str) -> DataFrame:
    """Several topics as one stream of raw records: topic, partition, offset, timestamp, key, value."""
    options = {"startingOffsets": "earliest"} | options
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    return reader.option("subscribe", ",".join(topics)).options(**options).load()


def publisher(bootstrap_servers: str) -> Callable[[DataFrame], None]:
    """A function that sends rows of topic, key and value to their topics."""

    def publish(rows: DataFrame) -> None:
        rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()

    return publish


def kafka_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """The string key and value pair a Kafka sink writes, from two columns of ``df``."""
    return df.select(
        F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")
    )


def write_topic(
    df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, output_mode: str = "append"
) -> DataStreamWriter:
    """A writer sending ``df`` (key and value columns) to ``topic``; call ``start()`` on it."""
    return (
        df.writeStream.format("kafka")
        .outputMode(output_mode)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
