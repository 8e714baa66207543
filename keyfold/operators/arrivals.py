"""When records arrive: how late they are, and what a table of updates held at a moment.

Both questions need rows in order.  The order is cut into buckets, each small enough for one
task, and what a bucket needs to know of all earlier ones stands in a table of one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.running import Buckets, bucketed, plan_buckets


def late_counts(records: DataFrame, wait_minutes: Sequence[int], buckets: Buckets | None = None) -> DataFrame:
    """wait_minutes, records, late: how many records are later than each waiting time.

    ``records`` has seq, the order of arrival, and ts; copies are equal.  A record is late by the time
    between its own ts and the highest ts that arrived before it.
    """
    buckets = buckets or plan_buckets(records.select("seq"))
    rows = records.select("seq", "ts").distinct().withColumn("_bucket", buckets.of("seq")).repartition("_bucket")
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy("_bucket").agg(F.max("ts").alias("_newest"))
    before = newest.select("_bucket", F.max("_newest").over(earlier).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("ts").over(inside), F.col("_before"))
    late = rows.join(before, "_bucket").select((F.unix_micros(seen) - F.unix_micros("ts")).alias("late_by"))
    counts = late.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("late_by") > minutes * 60_000_000).alias(f"late_{minutes}") for minutes in wait_minutes],
    )
    found = [F.struct(F.lit(minutes).alias("wait_minutes"), "records", F.col(f"late_{minutes}").alias("late")) for minutes in wait_minutes]
    return counts.select(F.inline(F.array(*found)))


def counts_as_of(clicks: DataFrame, updates: DataFrame, buckets: Buckets | None = None) -> DataFrame:
    """Per click (seq, ts, user) the count that ``updates`` (seq, ts, user, count) had set for its user by then.

    Of the updates with a ts not after the click's, the one with the highest seq holds.  Added are
    known_clicks, null after a delete, and update_seq.  Clicks without a user know of no update.
    """
    at = F.unix_micros("ts").alias("at")
    none = F.lit(None).cast("struct<seq:bigint,count:bigint>").alias("update")
    update = F.struct(F.col("seq").cast("long").alias("seq"), F.col("count").cast("long").alias("count")).alias("update")
    both = clicks.select("seq", "ts", "user", at, none).unionByName(
        updates.filter(F.col("user").isNotNull()).select(F.lit(None).cast("long").alias("seq"), "ts", "user", at, update)
    )
    buckets = buckets or plan_buckets(both.select(F.col("at").alias("seq")))
    rows, key = bucketed(both, ["user"], buckets, "at", distinct=True)
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy(*key, "_bucket").agg(F.max("update").alias("_newest"))
    before = newest.select(*key, "_bucket", F.max("_newest").over(earlier).alias("_before"))
    until_now = Window.partitionBy(*key, "_bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = F.max("update").over(until_now)
    known = F.when(F.col("_before.seq") > inside["seq"], F.col("_before")).otherwise(F.coalesce(inside, F.col("_before")))
    joined = rows.join(before, [*key, "_bucket"]).withColumn("_known", known).filter(F.col("seq").isNotNull())
    return joined.select(
        "seq", "ts", "user", F.col("_known.count").alias("known_clicks"), F.col("_known.seq").alias("update_seq")
    )
