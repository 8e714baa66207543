"""Running totals per key in arrival order, without putting a hot key in one task.

A history (the value of an aggregate after every record) is a prefix sum per
key ordered by ``seq``.  A window partitioned by the key alone would sort all of
a key's records in one task, and one key may hold a third of all rows.  The
prefix sum is therefore taken in two levels:

1. Keys with more than ``hot_over`` records are *hot*.  That threshold rises with
   the number of records, so there are at most ``MAX_HOT_KEYS`` hot keys and their
   list can always be broadcast.  A hot key's records are cut into buckets of
   ``width`` consecutive ``seq`` values.  The width follows from how densely ``seq``
   is used inside its ranges; gaps between ranges, as between the partitions of a
   topic, do not widen it.  Every other key is a single bucket, which is small by
   definition.
2. Per (key, bucket) the counts and sums are aggregated; a window over this
   table, which has about one row per key, gives per (key, bucket) the totals
   of all earlier buckets.
3. Each record adds the running total inside its own (key, bucket), a window
   whose groups are bounded by the bucket size.

Copies of a record are dropped first, by a hash aggregate that combines them
inside each map task before the shuffle, so a record delivered many times
crosses the network at most once per map task.  The distinct records are then
hash-partitioned once by (key, bucket); the per-bucket aggregate, the join with
the earlier-bucket totals and the inner window all reuse that partitioning.

The same bucketing gives every record the key's record just before it
(:func:`with_previous`), the other per-key question asked in arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records per bucket aimed at; a bucket is one sort in one task.
ROWS_PER_BUCKET = 1 << 20
# Most hot keys there can be, since their list is broadcast.
MAX_HOT_KEYS = 1_000_000
# Values of seq that differ above these bits are of different ranges (topic partitions).
RANGE_BITS = 47


@dataclass(frozen=True)
class Buckets:
    """Cut keys with more than ``hot_over`` records into ``width`` positions each."""

    width: int = ROWS_PER_BUCKET
    hot_over: int = ROWS_PER_BUCKET

    def of(self, seq: str) -> Column:
        """First position of the bucket that holds the long column named ``seq``."""
        return F.col(seq) - F.pmod(F.col(seq), F.lit(self.width).cast("long"))


def plan_buckets(records: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Buckets:
    """Buckets for ``records`` from the number and the spacing of their ``seq`` values."""
    lo, hi = F.min("seq").cast("double"), F.max("seq").cast("double")
    ranges = records.groupBy(F.shiftright("seq", RANGE_BITS)).agg(
        (hi - lo + 1).alias("span"), F.count("seq").alias("n")
    )
    span, n = ranges.agg(F.sum("span"), F.sum("n")).first()
    if not n:
        return Buckets(rows_per_bucket, rows_per_bucket)
    width = min(max(1, int(span / n * rows_per_bucket)), (1 << 62))
    return Buckets(width, max(rows_per_bucket, n // MAX_HOT_KEYS))


def _with_key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null join columns standing for ``keys``, so a null key joins to itself."""
    key_cols: list[str] = []
    for i, k in enumerate(keys):
        df = df.withColumns(
            {f"_k{i}": F.coalesce(F.col(k), F.lit("")), f"_k{i}_null": F.col(k).isNull()}
        )
        key_cols += [f"_k{i}", f"_k{i}_null"]
    return df, key_cols


def _plus(a: Column, b: Column) -> Column:
    """``a + b``, where a null term counts as nothing."""
    return F.coalesce(a + b, a, b)


def bucketed(
    records: DataFrame, keys: Sequence[str], buckets: Buckets, order: str, distinct: bool
) -> tuple[DataFrame, list[str]]:
    """Distinct records with key columns and ``_bucket``, hash-partitioned by both.

    Copies are dropped before anything is shuffled by key, so they combine in
    each map task.  Hot keys get a bucket from ``order``; all other keys are bucket 0.
    """
    prepared = records.distinct() if distinct else records
    prepared, key_cols = _with_key_columns(prepared, keys)
    counts = prepared.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_records"))
    hot = counts.filter(F.col("_records") > F.lit(buckets.hot_over)).select(
        *key_cols, F.lit(True).alias("_hot")
    )
    prepared = prepared.join(F.broadcast(hot), on=key_cols, how="left")
    prepared = prepared.withColumn(
        "_bucket", F.when(F.col("_hot"), buckets.of(order)).otherwise(F.lit(0).cast("long"))
    ).drop("_hot")
    return prepared.repartition(*key_cols, "_bucket"), key_cols


def running_totals(
    records: DataFrame,
    keys: Sequence[str],
    buckets: Buckets,
    sums: Mapping[str, str] | None = None,
    count_name: str = "n",
    order: str = "seq",
    distinct: bool = True,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add a running count and running sums per key, in ``order`` order.

    ``records`` holds one row per delivered record (copies of a ``seq`` are
    dropped when ``distinct``).  ``sums`` maps an output name to a number column
    of ``records``; each output is the sum of that column over the key's records
    up to and including the current one.  Keys may be null; a null key is a key.

    ``initial``, when given, holds the totals each key had before these records:
    the key columns, ``count_name`` and one column per name of ``sums``.  It is
    joined to the per-bucket table, which has about one row per key, never to
    the records themselves.
    """
    sums = dict(sums or {})
    prepared, key_cols = bucketed(records, keys, buckets, order, distinct)
    group = key_cols + ["_bucket"]

    per_bucket = prepared.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{name}") for name, c in sums.items()]
    )
    earlier = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_bucket.select(
        *group,
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_pn"),
        *[F.sum(f"_bs_{name}").over(earlier).alias(f"_ps_{name}") for name in sums],
    )
    if initial is not None:
        start, start_cols = _with_key_columns(initial, keys)
        start = start.select(
            *[F.col(c).alias(k) for c, k in zip(start_cols, key_cols)],
            F.col(count_name).alias("_in"),
            *[F.col(name).alias(f"_is_{name}") for name in sums],
        )
        prefix = prefix.join(start, on=key_cols, how="left")
        prefix = prefix.withColumns(
            {
                "_pn": F.col("_pn") + F.coalesce(F.col("_in"), F.lit(0)),
                **{
                    f"_ps_{n}": _plus(F.col(f"_ps_{n}"), F.col(f"_is_{n}"))
                    for n in sums
                },
            }
        ).drop("_in", *[f"_is_{name}" for name in sums])
    joined = prepared.join(prefix, on=group, how="left")
    inner = Window.partitionBy(*group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outputs = {count_name: F.col("_pn") + F.count(F.lit(1)).over(inner)}
    for name, c in sums.items():
        within = F.sum(c).over(inner)
        outputs[name] = _plus(F.col(f"_ps_{name}"), within)
    helper = [*group, "_pn", *[f"_ps_{name}" for name in sums]]
    return joined.withColumns(outputs).drop(*helper)


def with_previous(
    records: DataFrame,
    keys: Sequence[str],
    buckets: Buckets,
    columns: Sequence[str],
    order: str = "seq",
    distinct: bool = True,
    prefix: str = "previous_",
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add, per record, ``columns`` of the key's record just before it in ``order``.

    Each column ``c`` gets ``<prefix>c``; ``<prefix>exists`` tells whether there
    was an earlier record at all, since the earlier record's values may be null.
    Hot keys are cut into buckets as for :func:`running_totals`: inside a bucket
    the previous record is a ``lag``; the first record of a bucket takes the last
    record of the key's nearest earlier bucket, found on a table of about one
    row per key.

    ``initial``, when given, holds each key's last record before these records
    (the key columns and ``columns``); a key's first record takes it.
    """
    prepared, key_cols = bucketed(records, keys, buckets, order, distinct)
    group = key_cols + ["_bucket"]
    carried = F.struct(*[F.col(c).alias(c) for c in columns])
    last = prepared.groupBy(*group).agg(F.max_by(carried, F.col(order)).alias("_last"))
    earlier = Window.partitionBy(*key_cols).orderBy("_bucket")
    before = last.select(*group, F.lag("_last").over(earlier).alias("_before"))
    if initial is not None:
        start, _ = _with_key_columns(initial, keys)
        start = start.select(*key_cols, F.struct(*[F.col(c) for c in columns]).alias("_start"))
        before = (
            before.join(start, on=key_cols, how="left")
            .withColumn("_before", F.coalesce(F.col("_before"), F.col("_start")))
            .drop("_start")
        )
    joined = prepared.join(before, on=group, how="left")
    inner = Window.partitionBy(*group).orderBy(order)
    previous = F.coalesce(F.lag(carried).over(inner), F.col("_before"))
    return (
        joined.withColumn("_previous", previous)
        .withColumns(
            {
                **{f"{prefix}{c}": F.col("_previous")[c] for c in columns},
                f"{prefix}exists": F.col("_previous").isNotNull(),
            }
        )
        .drop(*group, "_before", "_previous")
    )
