"""Per-record running totals of a stream, one micro-batch at a time.

A history row is a key's running count and sums after one record.  Each
micro-batch is handed to :func:`~keyfold.operators.running.running_totals`, the
batch operator that cuts hot keys into ``seq`` buckets, starting from every
key's totals as they stood after the previous micro-batch.  So no key's records
are sorted in one task and no per-record Python runs, however hot a key is or
however large a micro-batch.

Two outputs are kept, both ignoring a retried ``batch_id``:

- ``<path>/rows``, a :class:`~keyfold.sources.sinks.BatchLog` with the history
  rows of each micro-batch;
- ``<path>/totals``, a :class:`~keyfold.sources.sinks.KeyedTable` of each key's
  latest totals, taken from the committed rows of the micro-batch.

A micro-batch reads the totals as of the batch before it, so a retry after a
crash, whether before or after either write, gives the same rows.

:class:`PreviousRecords` does the same for pairing each record with its key's
record just before it, carrying each key's last record between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.running import plan_buckets, running_totals, with_previous
from keyfold.sources.sinks import BatchLog, KeyedTable
from keyfold.streaming.runner import COMPACT_EVERY


def earlier_state(
    table: KeyedTable,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    batch_id: int,
) -> DataFrame | None:
    """``table`` after the batch before ``batch_id``, for the keys of ``batch``.

    The batch's keys are semi-joined to the table before its per-key aggregate, so
    that shuffle carries only those keys.  None before the first batch.
    """
    spark = batch.sparkSession
    if batch_id == 0 or not table.log.exists(spark):
        return None
    only = batch.select(*keys).distinct()
    return table.current(spark, columns=list(columns), as_of=batch_id - 1, only=only)


class RunningSums:
    """Sums per key over a stream, one row per key, kept exactly once.

    ``others`` names columns that are not added but combined by another aggregate, such as ``F.min``.

    Each micro-batch adds its own totals to those of the batches before, read as of the
    previous batch, so a retried batch adds nothing twice.  ``finish`` turns the totals
    (keys and ``sums``) into the rows to store; it must keep those columns.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        sums: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
        others: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self.keys = list(keys)
        self.combine = dict.fromkeys(sums, F.sum) | dict(others or {})
        self.finish = finish
        self.table = KeyedTable(path, key=self.keys, compact_every=COMPACT_EVERY)

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add the totals of one micro-batch, one row per key."""
        columns = [*self.keys, *self.combine]
        before = earlier_state(self.table, totals, self.keys, columns, batch_id)
        if before is not None:
            both = totals.select(*columns).unionByName(before)
            totals = both.groupBy(*self.keys).agg(
                *[combine(c).alias(c) for c, combine in self.combine.items()]
            )
        self.table.upsert(self.finish(totals), batch_id)

    def changed(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a micro-batch stored: its keys with their totals after it."""
        return self.table.log.read_batch(spark, batch_id)


class RunningHistory:
    """Running count and sums per key over a stream, kept exactly once.

    ``sums`` maps an output name to a number column of the stream, as for
    ``running_totals``.  ``finish`` turns the running rows (order column, keys,
    count and sums) into the rows to store; it must keep those columns.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        sums: Mapping[str, str],
        count_name: str = "n",
        order: str = "seq",
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ):
        root = path.rstrip("/")
        self.keys = list(keys)
        self.sums = dict(sums)
        self.count_name = count_name
        self.order = order
        self.finish = finish or (lambda df: df)
        self.rows = BatchLog(f"{root}/rows")
        self.totals = KeyedTable(f"{root}/totals", key=self.keys, compact_every=COMPACT_EVERY)

    def _before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        columns = [*self.keys, self.count_name, *self.sums]
        return earlier_state(self.totals, batch, self.keys, columns, batch_id)

    def extend(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: append the batch's history rows and new totals."""
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            running = running_totals(
                batch,
                self.keys,
                plan_buckets(batch.select(F.col(self.order).alias("seq"))),
                sums=self.sums,
                count_name=self.count_name,
                order=self.order,
                initial=self._before(batch, batch_id),
            )
            self.rows.write(self.finish(running), batch_id)
        finally:
            batch.unpersist()
        committed = self.rows.read_batch(spark, batch_id)
        carried = F.struct(F.col(self.count_name), *[F.col(name) for name in self.sums])
        latest = committed.groupBy(*self.keys).agg(
            F.max_by(carried, F.col(self.order)).alias("_latest")
        )
        self.totals.upsert(latest.select(*self.keys, "_latest.*"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every committed history row once."""
        return self.rows.read(spark)


class PreviousRecords:
    """Each record of a stream with its key's record just before it, kept exactly once.

    Per micro-batch, :func:`~keyfold.operators.running.with_previous` pairs the
    records, starting from each key's last record of earlier batches, kept in
    the keyed table ``<path>/last``.  ``finish`` turns the pairs into the rows
    appended to the batch log ``<path>/rows`` (for example, keeps some of them).
    Records are taken in ``order`` within a batch and batches in arrival order.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        columns: Sequence[str],
        order: str = "seq",
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ):
        root = path.rstrip("/")
        self.keys = list(keys)
        self.columns = list(columns)
        self.order = order
        self.finish = finish or (lambda df: df)
        self.rows = BatchLog(f"{root}/rows")
        self.last = KeyedTable(f"{root}/last", key=self.keys, compact_every=COMPACT_EVERY)

    def extend(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: append the batch's rows and each key's last record."""
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            prior = earlier_state(
                self.last, batch, self.keys, [*self.keys, *self.columns], batch_id
            )
            paired = with_previous(
                batch,
                self.keys,
                plan_buckets(batch.select(F.col(self.order).alias("seq"))),
                self.columns,
                order=self.order,
                initial=prior,
            )
            self.rows.write(self.finish(paired), batch_id)
            carried = F.struct(*[F.col(c) for c in self.columns])
            latest = batch.groupBy(*self.keys).agg(
                F.max_by(carried, F.col(self.order)).alias("_latest")
            )
            self.last.upsert(latest.select(*self.keys, "_latest.*"), batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every committed row once."""
        return self.rows.read(spark)
