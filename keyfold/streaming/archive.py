"""An archive of several feeds in one table, with a manifest of what it holds.

Every record goes unchanged into the archive, in folders by feed and day, so that a day of one
feed can be read alone.  A record is known by its feed and seq: copies are recognised in
checkpointed state however late they come.  The manifest has one row per feed and day and is
updated from what each micro-batch committed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.sources.feeds import CLICK_FEED, COUNT_CHANGELOG, ORDER_FEED, TEXT_FEED, WEATHER_FEED, read_feed_stream
from keyfold.sources.sinks import BatchLog, KeyedTable
from keyfold.sources.workspace import run_dir
from keyfold.streaming.history import RunningSums
from keyfold.streaming.runner import AVAILABLE_NOW, await_done, checkpoint, start_each_batch

FEEDS = (WEATHER_FEED, TEXT_FEED, ORDER_FEED, CLICK_FEED, COUNT_CHANGELOG)
FOLDERS = ["feed", "day"]
MANIFEST_SCHEMA = "feed string, day date, records bigint, first_seq bigint, last_seq bigint, value_bytes bigint"
ARCHIVE_SCHEMA = "seq bigint, ts timestamp, key string, value string, feed string, day date"


def manifest_of(records: DataFrame) -> DataFrame:
    """What archived records amount to: one row per feed and day."""
    return records.groupBy(*FOLDERS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"),
    )


def start_feed_archive(feeds: Mapping[str, DataFrame], out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start archiving streams with a feed's columns, given by name, to ``<out>/archive``."""
    archive = BatchLog(f"{out}/archive")
    extremes = {"first_seq": F.min, "last_seq": F.max}
    manifest = RunningSums(f"{out}/manifest", FOLDERS, ["records", "value_bytes"], others=extremes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        archive.write(batch, batch_id, partition_by=FOLDERS)
        manifest.add(manifest_of(archive_of(batch.sparkSession, archive.batch_path(batch_id))), batch_id)

    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day")
    named = [feed.select("seq", "ts", "key", "value", F.lit(name).alias("feed"), day) for name, feed in feeds.items()]
    records = reduce(DataFrame.unionByName, named).dropDuplicates(["feed", "seq"])
    return start_each_batch(records, handle, checkpoint(out, "archive"), trigger)


def archive_of(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archived(spark: SparkSession, out: str) -> DataFrame:
    """The archive: seq, ts, key, value, feed, day.  Filters on feed and day choose folders."""
    return archive_of(spark, f"{out}/archive")


def manifest_table(spark: SparkSession, out: str) -> DataFrame:
    """The manifest of the archive, as it stands."""
    table = KeyedTable(f"{out}/manifest", key=FOLDERS)
    if not table.log.exists(spark):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return table.current(spark, columns=["feed", "day", "records", "first_seq", "last_seq", "value_bytes"])


def run_feed_archive_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Archive all available input of the five feeds and return the manifest."""
    feeds = {name: read_feed_stream(spark, source, name, max_files) for name in FEEDS}
    await_done(start_feed_archive(feeds, out, AVAILABLE_NOW))
    return manifest_table(spark, out)


def stream_feed_archive(spark: SparkSession, source: str) -> DataFrame:
    """Streaming archive of all feeds; returns its manifest."""
    return run_feed_archive_stream(spark, source, run_dir(spark, "stream_feed_archive"))
