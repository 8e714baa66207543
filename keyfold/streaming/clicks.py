"""Streaming jobs over ``click_feed`` and ``count_changelog``.

Per-user and global click counts are streaming aggregates in update mode over
deduplicated records.  The count changelog is applied to a keyed table batch by
batch: within a micro-batch the latest update per key wins, and across batches
the table keeps the update with the highest ``seq``, so replaying a batch or a
copy of an old update changes nothing and needs no deduplication state.

The per-click history appends each click with its user's running count, the
finest grain of the per-user count changelog; counts carry over between
micro-batches through a keyed totals table.

The click-count service chains two jobs through an update log: the first writes
per-user count updates, the second reads that log as a stream and keeps the
latest count per user, from which the total is answered.

The click counter writes no output at all: its counts are read from the state that Spark
keeps in its checkpoint, while it runs or after it has stopped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators import clicks as C
from keyfold.sources.feeds import CLICK_FEED, COUNT_CHANGELOG, distinct_records_stream
from keyfold.sources.feeds import read_feed_stream
from keyfold.sources.sinks import BATCH_COLUMN, DELETED_COLUMN, BatchLog, KeyedTable, any_match
from keyfold.sources.workspace import run_dir
from keyfold.streaming.history import PreviousRecords, RunningHistory
from keyfold.streaming.runner import AVAILABLE_NOW, COMPACT_EVERY, await_done, checkpoint
from keyfold.streaming.runner import start_each_batch

COUNT_SCHEMA = "user string, clicks bigint"
COUNT_UPDATE_SCHEMA = "user string, clicks bigint, version bigint"


def start_clicks_per_user(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start upserting per-user running counts into the keyed table ``<out>/counts``."""
    counts = C.clicks_per_user(distinct_records_stream(records))
    table = KeyedTable(f"{out}/counts", key=["user"], compact_every=COMPACT_EVERY)
    return start_each_batch(counts, table.upsert, checkpoint(out, "counts"), trigger, "update")


def count_table(spark: SparkSession, out: str, version: str = BATCH_COLUMN) -> DataFrame:
    """user, clicks: the count table of a job that writes to ``out``, as it stands."""
    table = KeyedTable(f"{out}/counts", key=["user"], version=version)
    if not table.log.exists(spark):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return table.current(spark, columns=["user", "clicks"])


def run_clicks_per_user_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Take all available input into the count table and return it."""
    records = read_feed_stream(spark, source, CLICK_FEED, max_files)
    await_done(start_clicks_per_user(records, out, AVAILABLE_NOW))
    return count_table(spark, out)


def stream_clicks_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Streaming per-user click counts in a keyed count table."""
    return run_clicks_per_user_stream(spark, source, run_dir(spark, "stream_clicks_per_user"))


def start_click_counter(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start counting clicks per user in the job's own state, without an output table."""
    counts = C.clicks_per_user(distinct_records_stream(records))
    writer = counts.writeStream.format("noop").outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint(out, "counter"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def counts_in_state(spark: SparkSession, out: str, as_of: int | None = None) -> DataFrame:
    """user, clicks of a click counter after its last micro-batch, or after micro-batch ``as_of``.

    Spark keeps the state of about the last hundred micro-batches.
    """
    location = checkpoint(out, "counter")
    if not any_match(spark, f"{location}/commits/[0-9]*"):
        return spark.createDataFrame([], COUNT_SCHEMA)
    reader = spark.read.format("statestore")
    if as_of is not None:
        reader = reader.option("batchId", as_of)
    return reader.load(location).select(F.col("key.key").alias("user"), F.col("value.count").alias("clicks"))


def stream_clicks_total_from_state(spark: SparkSession, source: str) -> DataFrame:
    """The total of all clicks, answered from the state of the click counter."""
    out = run_dir(spark, "stream_clicks_total_from_state")
    await_done(start_click_counter(read_feed_stream(spark, source, CLICK_FEED), out, AVAILABLE_NOW))
    return C.total_of(counts_in_state(spark, out))


def start_click_history(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start appending every click with its user's running count to ``<out>/history/rows``."""
    clicks = distinct_records_stream(records).select("seq", F.col("key").alias("user"))
    history = RunningHistory(f"{out}/history", keys=["user"], sums={}, count_name="clicks")
    return start_each_batch(clicks, history.extend, checkpoint(out, "history"), trigger)


def click_history(spark: SparkSession, out: str) -> DataFrame:
    """The history of a job that writes to ``out``, as it stands."""
    rows = BatchLog(f"{out}/history/rows")
    if not rows.exists(spark):
        return spark.createDataFrame([], "seq bigint, user string, clicks bigint")
    return rows.read(spark).select("seq", "user", "clicks")


def run_click_history_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Take all available input into the history and return it."""
    records = read_feed_stream(spark, source, CLICK_FEED, max_files)
    await_done(start_click_history(records, out, AVAILABLE_NOW))
    return click_history(spark, out)


def stream_click_history(spark: SparkSession, source: str) -> DataFrame:
    """Streaming per-click changelog of running click counts per user."""
    return run_click_history_stream(spark, source, run_dir(spark, "stream_click_history"))


def start_clicks_total(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start appending the running total after each micro-batch to ``<out>/totals``."""
    total = C.clicks_total(distinct_records_stream(records))
    log = BatchLog(f"{out}/totals")
    return start_each_batch(total, log.write, checkpoint(out, "total"), trigger, "update")


def last_total(spark: SparkSession, out: str) -> DataFrame:
    """One row: the total of a job that writes to ``out``, as it stands."""
    log = BatchLog(f"{out}/totals")
    if not log.exists(spark):
        return spark.createDataFrame([(0,)], "clicks bigint")
    emitted = log.read(spark)
    return emitted.agg(
        F.coalesce(F.max_by("clicks", "batch_id"), F.lit(0)).cast("long").alias("clicks")
    )


def run_clicks_total_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Count all available input and return the total."""
    records = read_feed_stream(spark, source, CLICK_FEED, max_files)
    await_done(start_clicks_total(records, out, AVAILABLE_NOW))
    return last_total(spark, out)


def stream_clicks_total(spark: SparkSession, source: str) -> DataFrame:
    """Streaming global click count; the last emitted total."""
    return run_clicks_total_stream(spark, source, run_dir(spark, "stream_clicks_total"))


def changelog_updates(batch: DataFrame) -> DataFrame:
    """One micro-batch of a count changelog as keyed upserts and deletes.

    Per key the update with the highest ``seq`` wins; a null or non-integer value
    becomes a delete.  Columns: user, clicks, seq, deleted.
    """
    updates = batch.filter(F.col("key").isNotNull()).select(
        "key", "seq", C.parse_count(F.col("value")).alias("count")
    )
    latest = updates.groupBy("key").agg(
        F.max_by("count", "seq").alias("clicks"), F.max("seq").alias("seq")
    )
    return latest.select(
        F.col("key").alias("user"),
        "clicks",
        "seq",
        F.col("clicks").isNull().alias(DELETED_COLUMN),
    )


def start_changelog_latest(changelog: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start merging a count changelog into the keyed table ``<out>/table``, deletes applied."""
    table = KeyedTable(f"{out}/table", key=["user"], version="seq", compact_every=COMPACT_EVERY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(changelog_updates(batch), batch_id)

    return start_each_batch(changelog, merge, checkpoint(out, "changelog"), trigger)


def changelog_table(spark: SparkSession, out: str) -> DataFrame:
    """The table of a job that merges a changelog into ``out``, as it stands."""
    table = KeyedTable(f"{out}/table", key=["user"], version="seq")
    if not table.log.exists(spark):
        return spark.createDataFrame([], "user string, clicks bigint, seq bigint")
    return table.current(spark, columns=["user", "clicks", "seq"])


def run_changelog_latest_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Merge all available updates and return the table."""
    changelog = read_feed_stream(spark, source, COUNT_CHANGELOG, max_files)
    await_done(start_changelog_latest(changelog, out, AVAILABLE_NOW))
    return changelog_table(spark, out)


def stream_changelog_latest(spark: SparkSession, source: str) -> DataFrame:
    """Streaming merge of the count changelog into its current table."""
    return run_changelog_latest_stream(spark, source, run_dir(spark, "stream_changelog_latest"))


def start_count_updates(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """The service's first job: start writing the changed counts of each micro-batch to ``<out>/click_counts``.

    Each update carries the number of its micro-batch as version.
    """
    counts = C.clicks_per_user(distinct_records_stream(records))
    log = BatchLog(f"{out}/click_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.withColumn("version", F.lit(batch_id).cast("long")), batch_id)

    return start_each_batch(counts, publish, checkpoint(out, "click_counts"), trigger, "update")


def start_count_table(spark: SparkSession, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """The service's second job: start keeping the latest count per user of ``<out>/click_counts`` in ``<out>/counts``.

    It may start before the first job has written anything.
    """
    table = KeyedTable(
        f"{out}/counts", key=["user"], version="version", compact_every=COMPACT_EVERY
    )
    updates = spark.readStream.schema(COUNT_UPDATE_SCHEMA).parquet(f"{out}/click_counts/batch_id=*")
    return start_each_batch(updates, table.upsert, checkpoint(out, "counts"), trigger)


def answer_total(spark: SparkSession, out: str) -> DataFrame:
    """The service's answer to the total-count request, one row."""
    return C.total_of(count_table(spark, out, "version"))


def run_click_count_service_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Run both jobs of the service over all available input and return the total."""
    await_done(start_count_updates(read_feed_stream(spark, source, CLICK_FEED, max_files), out, AVAILABLE_NOW))
    await_done(start_count_table(spark, out, AVAILABLE_NOW))
    return answer_total(spark, out)


def stream_click_count_service(spark: SparkSession, source: str) -> DataFrame:
    """The click-count service as two chained streaming jobs, answering the total."""
    out = run_dir(spark, "stream_click_count_service")
    return run_click_count_service_stream(spark, source, out)


def start_changelog_stale_replays(changelog: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start appending a changelog's stale replays to ``<out>/stale/rows`` as they arrive.

    An update is stale when its count is below the count the key's update just
    before set; each key's last update carries over between micro-batches, and
    copies of an update are dropped in checkpointed state.
    """
    records = distinct_records_stream(changelog).select("seq", "key", "value")
    pairs = PreviousRecords(
        f"{out}/stale", keys=["user"], columns=["count"], finish=C.stale_replays
    )
    return start_each_batch(C.changelog_updates(records), pairs.extend, checkpoint(out, "stale"), trigger)


def run_changelog_stale_replays_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Check all available updates and return the stale ones."""
    changelog = read_feed_stream(spark, source, COUNT_CHANGELOG, max_files)
    await_done(start_changelog_stale_replays(changelog, out, AVAILABLE_NOW))
    rows = BatchLog(f"{out}/stale/rows")
    if not rows.exists(spark):
        return spark.createDataFrame([], "seq bigint, user string, previous bigint, count bigint")
    return rows.read(spark).select("seq", "user", "previous", "count")


def stream_changelog_stale_replays(spark: SparkSession, source: str) -> DataFrame:
    """Streaming check of the count changelog for stale replayed updates."""
    out = run_dir(spark, "stream_changelog_stale_replays")
    return run_changelog_stale_replays_stream(spark, source, out)
