"""Streaming jobs over a growing ``text_feed``.

The upper-case relay and the normaliser append to file sinks.  Moderation fans each micro-batch
out to a clean sink and a dead-letter sink from one ``foreachBatch``: the batch
is routed once, persisted, and written to both sinks under its ``batch_id``, so
a retried batch adds nothing to either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.text import BLOCKED_WORDS, MAX_LENGTH
from keyfold.operators import text as T
from keyfold.sources.feeds import TEXT_FEED, distinct_records_stream, read_feed_stream
from keyfold.sources.sinks import BatchLog
from keyfold.sources.workspace import run_dir
from keyfold.streaming.runner import AVAILABLE_NOW, await_done, checkpoint
from keyfold.streaming.runner import start_each_batch, start_to_files

ROUTES = (T.CLEAN, T.DEAD_LETTER)
ROUTED_SCHEMA = "seq bigint, key string, route string, text string"


def start_uppercase_relay(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start appending every record once, value upper-cased, to the Parquet folder ``<out>/uppercase``."""
    upper = T.uppercase(distinct_records_stream(records))
    return start_to_files(upper, f"{out}/uppercase", checkpoint(out, "uppercase"), trigger)


def run_uppercase_relay_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Relay all available input and return what the sink holds."""
    records = read_feed_stream(spark, source, TEXT_FEED, max_files)
    await_done(start_uppercase_relay(records, out, AVAILABLE_NOW))
    return spark.read.parquet(f"{out}/uppercase").select("seq", "key", "value")


def stream_uppercase_relay(spark: SparkSession, source: str) -> DataFrame:
    """Streaming upper-case relay of the text feed."""
    return run_uppercase_relay_stream(spark, source, run_dir(spark, "stream_uppercase_relay"))


def start_text_normalize(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start appending every record once, normalised, to the Parquet folder ``<out>/normalized``.

    The normaliser alone as a stream: white space runs collapsed to one space,
    ends trimmed, upper-cased; a null value stays null.  The file sink's commit
    log and the checkpointed deduplication make a restart resume without loss
    or repeats.
    """
    normalized = T.normalized(distinct_records_stream(records))
    return start_to_files(normalized, f"{out}/normalized", checkpoint(out, "normalized"), trigger)


def run_text_normalize_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Normalise all available input and return what the sink holds."""
    records = read_feed_stream(spark, source, TEXT_FEED, max_files)
    await_done(start_text_normalize(records, out, AVAILABLE_NOW))
    return spark.read.parquet(f"{out}/normalized").select("seq", "key", "text")


def stream_text_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Streaming text normaliser into an append sink."""
    return run_text_normalize_stream(spark, source, run_dir(spark, "stream_text_normalize"))


def start_text_routing(
    records: DataFrame,
    out: str,
    lossless: bool = False,
    words: Sequence[str] = BLOCKED_WORDS,
    limit: int = MAX_LENGTH,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Start routing messages into the batch logs ``<out>/clean`` and ``<out>/dead_letter``.

    As coded by default (dead letters carry normalised text, blanks are dropped);
    ``lossless`` routes as specified (invalid messages unchanged to dead letters).
    ``words`` (upper case) and ``limit`` are the settings of the blocklist and length rules.
    """
    flags = T.rule_flags(distinct_records_stream(records), words, limit)
    routed = T.moderate_lossless(flags) if lossless else T.moderate(flags)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for route in ROUTES:
                part = batch.filter(F.col("route") == F.lit(route)).select("seq", "key", "text")
                BatchLog(f"{out}/{route}").write(part, batch_id)
        finally:
            batch.unpersist()

    return start_each_batch(routed, fan_out, checkpoint(out, "routing"), trigger)


def routed_messages(spark: SparkSession, out: str) -> DataFrame:
    """Both sinks of a routing job as they stand: seq, key, route, text."""
    result = spark.createDataFrame([], ROUTED_SCHEMA)
    for route in ROUTES:
        log = BatchLog(f"{out}/{route}")
        if log.exists(spark):
            result = result.unionByName(log.read(spark).select("seq", "key", F.lit(route).alias("route"), "text"))
    return result


def run_text_routing_stream(
    spark: SparkSession,
    source: str,
    out: str,
    lossless: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Route all available input and return both sinks together."""
    records = read_feed_stream(spark, source, TEXT_FEED, max_files)
    await_done(start_text_routing(records, out, lossless, trigger=AVAILABLE_NOW))
    return routed_messages(spark, out)


def stream_text_routing(spark: SparkSession, source: str) -> DataFrame:
    """Streaming moderation as coded into a clean and a dead-letter sink."""
    return run_text_routing_stream(spark, source, run_dir(spark, "stream_text_routing"))


def stream_text_routing_lossless(spark: SparkSession, source: str) -> DataFrame:
    """Streaming moderation as specified: invalid messages unchanged to dead letters."""
    out = run_dir(spark, "stream_text_routing_lossless")
    return run_text_routing_stream(spark, source, out, lossless=True)
