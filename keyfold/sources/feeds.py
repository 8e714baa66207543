"""Reading keyed record feeds as batch tables or as streams.

A feed is a topic dump: one row per delivered record with ``seq`` (arrival
position, orders records), ``ts`` (producer time), and the string ``key`` and
``value`` exactly as produced.  A record may be delivered more than once; its
copies share ``seq`` and are equal in every column, so a record is identified by
its ``seq``.

Feeds are stored as Parquet, either as one file ``<folder>/<name>.parquet`` or
as a folder of that name holding part files.  Both forms are read through a
glob pattern, which the streaming file source also accepts, so batch and stream
see exactly the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType(), nullable=False),
        StructField("ts", TimestampType(), nullable=False),
        StructField("key", StringType(), nullable=True),
        StructField("value", StringType(), nullable=True),
    ]
)

WEATHER_FEED = "weather_feed"
TEXT_FEED = "text_feed"
ORDER_FEED = "order_feed"
CLICK_FEED = "click_feed"
COUNT_CHANGELOG = "count_changelog"


def feed_path(folder: str, name: str) -> str:
    """Glob that matches ``<folder>/<name>.parquet`` whether it is a file or a folder.

    The last character is written as a one-letter class so the path is treated
    as a pattern; a file or folder with a literal name is matched the same way.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path(folder, name))


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a feed with its declared schema.

    New files that appear under the feed's location are picked up in later
    micro-batches; ``max_files_per_trigger`` bounds how much one micro-batch takes.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path(folder, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record of a batch DataFrame holding ``seq``.

    Every column must be derived from the record alone, so copies of a record
    give equal rows; the rows are then deduplicated on all columns.  That runs as
    a hash aggregate with map-side combining and shuffles only the columns kept,
    so callers project and filter first.
    """
    return df.distinct()


def distinct_records_stream(df: DataFrame) -> DataFrame:
    """One row per record of a streaming DataFrame: later copies of a ``seq`` are dropped.

    The state keeps every ``seq`` seen (8 bytes of key per record) and is checkpointed,
    so a copy arriving in any later micro-batch, or after a restart, is still
    recognised, and no record is ever too late.
    """
    return df.dropDuplicates(["seq"])
