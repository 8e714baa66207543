"""Running totals carried over from earlier totals, and the streaming history handler."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from keyfold.operators.running import Buckets, bucketed, plan_buckets, running_totals
from keyfold.sources.kafka import seq_of
from keyfold.streaming.history import RunningHistory


def made_up_records(seed: int, count: int):
    """Made-up records: a hot key, a null key, sparse seqs, amounts that add up exactly, copies."""
    rnd = random.Random(seed)
    seqs = rnd.sample(range(50_000), count)
    rows = [
        (s, rnd.choice(["hot", "hot", "hot", "a", "b", None]), rnd.randint(-10**6, 10**6) / 8)
        for s in seqs
    ]
    return rows + rows[:5]


def brute_force(rows):
    totals, want = {}, {}
    for s, k, v in sorted(set(rows)):
        n, t = totals.get(k, (0, 0.0))
        totals[k] = (n + 1, t + v)
        want[s] = totals[k]
    return want


def as_df(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, v double")


def collected(df):
    return {r["seq"]: (r["n"], r["total"]) for r in df.select("seq", "n", "total").collect()}


def test_initial_totals_continue_a_split_run(spark):
    rows = made_up_records(11, 400)
    want = brute_force(rows)
    cut = sorted({s for s, _, _ in rows})[150]
    first = [r for r in rows if r[0] < cut]
    second = [r for r in rows if r[0] >= cut]
    for width, per_bucket in ((1, 10), (700, 20), (100_000, 10**6)):
        buckets = Buckets(width, per_bucket)
        head = running_totals(as_df(spark, first), ["key"], buckets, sums={"total": "v"})
        start = head.groupBy("key").agg(
            F.max_by(F.struct("n", "total"), "seq").alias("t")
        ).select("key", "t.*")
        tail = running_totals(
            as_df(spark, second), ["key"], buckets, sums={"total": "v"}, initial=start
        )
        got = {**collected(head), **collected(tail)}
        assert got == want


def test_history_handler_ignores_a_retried_batch(spark):
    rows = made_up_records(5, 300)
    want = brute_force(rows)
    seqs = sorted({s for s, _, _ in rows})
    cuts = [seqs[100], seqs[200]]
    parts = [
        [r for r in rows if r[0] < cuts[0]],
        [r for r in rows if cuts[0] <= r[0] < cuts[1]],
        [r for r in rows if r[0] >= cuts[1]],
    ]
    history = RunningHistory(
        tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history",
        keys=["key"],
        sums={"total": "v"},
    )
    history.extend(as_df(spark, parts[0]), 0)
    history.extend(as_df(spark, parts[1]), 1)
    # The same batch again, as after a failure between its writes and its commit.
    history.extend(as_df(spark, parts[1]), 1)
    history.extend(as_df(spark, parts[2]), 2)
    got = history.read(spark)
    assert got.count() == len(want)
    assert collected(got) == want


def test_hot_key_over_topic_partitions_is_cut_evenly(spark):
    partition, offset = F.col("id") % 10, F.floor(F.col("id") / 10)
    records = spark.range(10_000).select(seq_of(partition, offset).alias("seq"), F.lit("hot").alias("key"))
    cut, keys = bucketed(records, ["key"], plan_buckets(records, 100), "seq", distinct=True)
    sizes = [r["count"] for r in cut.groupBy(*keys, "_bucket").count().collect()]
    assert sum(sizes) == 10_000
    assert max(sizes) <= 100 and len(sizes) <= 110


def test_previous_record_matches_brute_force_for_every_bucket_width(spark):
    from keyfold.operators.running import with_previous

    rnd = random.Random(3)
    seqs = rnd.sample(range(20_000), 300)
    # Made-up updates: a hot key, a null key, deletes (null values) and copies.
    rows = [(s, rnd.choice(["hot", "hot", "a", None]), rnd.choice([None, *range(40)])) for s in seqs]
    rows += rows[:4]
    want, last = {}, {}
    for s, k, v in sorted(set(rows), key=lambda r: r[0]):
        want[s] = (k in last, last.get(k))
        last[k] = v
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    for width, per_bucket in ((1, 5), (333, 10), (50_000, 10**6)):
        got = with_previous(df, ["key"], Buckets(width, per_bucket), ["v"])
        result = {r["seq"]: (r["previous_exists"], r["previous_v"]) for r in got.collect()}
        assert result == want
        # The same records in two runs, the second starting from each key's last value.
        cut = sorted(seqs)[120]
        head = df.filter(F.col("seq") < cut)
        last = head.groupBy("key").agg(F.max_by(F.struct("v"), "seq").alias("l")).select("key", "l.*")
        tail = with_previous(
            df.filter(F.col("seq") >= cut), ["key"], Buckets(width, per_bucket), ["v"], initial=last
        )
        result = {r["seq"]: r["previous_v"] for r in tail.collect()}
        assert result == {s: v for s, (_, v) in want.items() if s >= cut}
