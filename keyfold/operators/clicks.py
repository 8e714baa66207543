"""Click counts and count changelogs.

Every click record counts once, whatever its value; users are the record keys
compared exactly, and records with a null key form one user ``null``.

A count changelog sets the current count of its key to its value.  Its table is
the latest update per key by ``seq``; an update whose value is null, or not a
decimal integer, deletes the key.  Summing the changelog itself would count a
user once per update, so totals are taken over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions import trim_blanks

# A decimal integer, padded with characters U+0000 to U+0020 on either side.
INTEGER_PATTERN = r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"

# Longest pause between two clicks of one visit.
SESSION_GAP_MINUTES = 30


def parse_count(value: Column) -> Column:
    """The integer a changelog value sets, or null for a delete."""
    return F.when(value.rlike(INTEGER_PATTERN), trim_blanks(value).try_cast("long"))


def clicks_per_user(records: DataFrame) -> DataFrame:
    """user, clicks: records per key over one-row-per-record input."""
    return records.groupBy(F.col("key").alias("user")).agg(F.count(F.lit(1)).alias("clicks"))


def click_sessions(records: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """user, started, ended, clicks of each visit, from one row per click (seq, ts, key).

    A click more than ``gap_minutes`` after the user's click before it starts a new visit.
    Clicks within one time slot of that length are always of one visit, so they are first
    combined per user and slot.  Only the slots are put in order, and a user has at most
    one for every ``gap_minutes`` of history, however many clicks the user makes.
    """
    gap = F.lit(gap_minutes * 60_000_000).cast("long")
    at = F.unix_micros("ts")
    slots = records.groupBy(F.col("key").alias("user"), (at - F.pmod(at, gap)).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("clicks")
    )
    in_time = Window.partitionBy("user").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    visits = slots.withColumn("opens", (pause > gap).cast("int")).withColumn(
        "visit", F.coalesce(F.sum("opens").over(in_time), F.lit(0))
    )
    return visits.groupBy("user", "visit").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("clicks").alias("clicks")
    ).drop("visit")


def clicks_total(records: DataFrame) -> DataFrame:
    """One row: the number of records (0 on empty input)."""
    return records.agg(F.count(F.lit(1)).alias("clicks"))


def latest_counts(changelog: DataFrame) -> DataFrame:
    """The changelog's table: user, clicks, seq of each live key's latest update.

    The aggregate buffers are two longs per key, so it runs as a hash aggregate
    with map-side combining; a hot key costs one row per map task.
    """
    updates = changelog.filter(F.col("key").isNotNull()).select(
        "key", "seq", parse_count(F.col("value")).alias("count")
    )
    latest = updates.groupBy("key").agg(
        F.max_by("count", "seq").alias("clicks"), F.max("seq").alias("seq")
    )
    return latest.filter(F.col("clicks").isNotNull()).select(
        F.col("key").alias("user"), "clicks", "seq"
    )


def total_of(table: DataFrame, column: str = "clicks") -> DataFrame:
    """One row: the sum of ``column`` over a count table, 0 when it is empty."""
    return table.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("clicks"))


def changelog_updates(changelog: DataFrame) -> DataFrame:
    """seq, user, count of every update with a key; count is null for a delete."""
    return changelog.filter(F.col("key").isNotNull()).select(
        "seq", F.col("key").alias("user"), parse_count(F.col("value")).alias("count")
    )


def stale_replays(with_previous_count: DataFrame) -> DataFrame:
    """seq, user, previous, count of updates that lower the count the update before set.

    Expects changelog updates with ``previous_count``, the count set by the
    key's update just before (null after a delete or for a key's first update).
    A counter only grows, so such an update is an older value replayed late.
    """
    return with_previous_count.filter(F.col("count") < F.col("previous_count")).select(
        "seq", "user", F.col("previous_count").alias("previous"), "count"
    )
