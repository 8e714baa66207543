"""Batch jobs over ``click_feed`` and ``count_changelog``: counts and changelogs.

Counting drops copies first: the deduplication shuffles only ``seq`` and the
key, and the count per user combines map-side, so the crawler that makes a
tenth of all clicks costs one row per map task in the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import clicks as C
from keyfold.operators.arrivals import counts_as_of
from keyfold.operators.running import plan_buckets, running_totals, with_previous
from keyfold.sources.feeds import CLICK_FEED, COUNT_CHANGELOG, distinct_records, read_feed
from keyfold.sources.sinks import KeyedTable, write_table
from keyfold.sources.workspace import run_dir


def clicks_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Clicks per user over the whole click feed."""
    records = distinct_records(read_feed(spark, source, CLICK_FEED).select("seq", "key"))
    return C.clicks_per_user(records)


def click_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Each user's visits: clicks with no pause of more than 30 minutes between them."""
    records = distinct_records(read_feed(spark, source, CLICK_FEED).select("seq", "ts", "key"))
    return C.click_sessions(records)


def click_counts_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Every click with the count that the published count table held for its user at that moment."""
    clicks = read_feed(spark, source, CLICK_FEED).select("seq", "ts", F.col("key").alias("user"))
    updates = read_feed(spark, source, COUNT_CHANGELOG).select(
        "seq", "ts", F.col("key").alias("user"), C.parse_count(F.col("value")).alias("count")
    )
    return counts_as_of(clicks, updates)


def clicks_total(spark: SparkSession, source: str) -> DataFrame:
    """All clicks in the click feed, one row."""
    return C.clicks_total(distinct_records(read_feed(spark, source, CLICK_FEED).select("seq")))


def _history(feed: DataFrame) -> DataFrame:
    buckets = plan_buckets(feed.select("seq"))
    clicks = feed.select("seq", F.col("key").alias("user"))
    return running_totals(clicks, keys=["user"], buckets=buckets, count_name="clicks").select(
        "seq", "user", "clicks"
    )


def click_history(spark: SparkSession, source: str) -> DataFrame:
    """Running click count of the user after every click, in seq order."""
    return _history(read_feed(spark, source, CLICK_FEED))


def run_click_count_service(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Clicks to a count changelog, changelog to a current-count table, then the total.

    Writes the per-click count updates to ``<out>/click_counts`` (the update
    stream), keeps the latest count per user in the keyed table ``<out>/counts``,
    and answers the total-count request from that table.
    """
    updates = write_table(_history(read_feed(spark, source, CLICK_FEED)), f"{out}/click_counts")
    table = KeyedTable(f"{out}/counts", key=["user"], version="seq")
    latest = updates.groupBy("user").agg(
        F.max("clicks").alias("clicks"), F.max("seq").alias("seq")
    )
    table.upsert(latest, batch_id=0)
    return C.total_of(table.current(spark, columns=["user", "clicks"]))


def click_count_service(spark: SparkSession, source: str) -> DataFrame:
    """The total click count, answered from the table built from the count changelog."""
    return run_click_count_service(spark, source, run_dir(spark, "click_count_service"))


def changelog_latest(spark: SparkSession, source: str) -> DataFrame:
    """The count changelog collapsed to each live key's latest count."""
    return C.latest_counts(read_feed(spark, source, COUNT_CHANGELOG))


def clicks_total_from_changelog(spark: SparkSession, source: str) -> DataFrame:
    """Current total click count: the sum of the live keys' latest counts."""
    return C.total_of(changelog_latest(spark, source))


def changelog_stale_replays(spark: SparkSession, source: str) -> DataFrame:
    """Count updates that set a key below the count its update just before set.

    Counts only grow, so these are stale updates replayed out of order; applied
    as they come, each would briefly roll a user's count back.  A delete in
    between starts the key afresh.
    """
    feed = read_feed(spark, source, COUNT_CHANGELOG)
    buckets = plan_buckets(feed.select("seq"))
    updates = C.changelog_updates(feed.select("seq", "key", "value"))
    return C.stale_replays(with_previous(updates, ["user"], buckets, ["count"]))
