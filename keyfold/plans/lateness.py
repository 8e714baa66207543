"""How late the records of each feed arrive, to choose how long a windowed job must wait."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.arrivals import late_counts
from keyfold.sources.feeds import CLICK_FEED, COUNT_CHANGELOG, ORDER_FEED, TEXT_FEED, WEATHER_FEED, read_feed

FEEDS = (WEATHER_FEED, TEXT_FEED, ORDER_FEED, CLICK_FEED, COUNT_CHANGELOG)
WAIT_MINUTES = (1, 60, 1440)


def run_feed_lateness(spark: SparkSession, source: str, wait_minutes: Sequence[int]) -> DataFrame:
    """feed, wait_minutes, records, late: records of each feed that arrive later than each waiting time."""
    parts = [
        late_counts(read_feed(spark, source, feed), wait_minutes).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Late records for waiting times of a minute, an hour and a day."""
    return run_feed_lateness(spark, source, WAIT_MINUTES)
