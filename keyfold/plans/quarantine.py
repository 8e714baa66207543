"""Quarantine monitoring across feeds: rejected records per feed and reason.

Both parsed feeds set records aside with a reason instead of failing the job.
This job counts them per (feed, reason), one small aggregate per feed over the
deduplicated ``seq`` and reason, combined into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import orders as O
from keyfold.operators import weather as W
from keyfold.sources.feeds import ORDER_FEED, WEATHER_FEED, distinct_records, read_feed


def _counted(rejected: DataFrame, feed: str) -> DataFrame:
    deduped = distinct_records(rejected.select("seq", "reason"))
    return deduped.groupBy("reason").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(feed).alias("feed"), "reason", "records"
    )


def reject_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rejected records per feed and reason: feed, reason, records."""
    weather = W.rejects(W.classify_readings(read_feed(spark, source, WEATHER_FEED)))
    orders = O.rejects(O.classify_orders(read_feed(spark, source, ORDER_FEED)))
    return _counted(weather, WEATHER_FEED).unionByName(_counted(orders, ORDER_FEED))
