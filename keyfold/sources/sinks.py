"""Sinks: plain tables, batch-partitioned logs and keyed update tables on Parquet.

Streaming writes must survive retries: Spark re-runs a micro-batch with the same
``batch_id`` after a failure.  A :class:`BatchLog` therefore stores each
micro-batch in its own folder ``batch_id=<n>``.  The folder is written elsewhere and
gets its name when it is complete, so what an interrupted attempt left is never read,
and a retry of a committed batch adds nothing.  This needs storage that renames a folder
in one step, as HDFS does.

A :class:`KeyedTable` is a ``BatchLog`` of updates read as a table: for each key
the update with the highest version wins, and an update flagged as a delete
removes the key.  Writes are appends, so an upsert costs the size of the update,
not the size of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
DELETED_COLUMN = "deleted"
#: Holds folders that are being written; readers skip names that begin with an underscore.
ATTEMPTS = "_attempts"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The path as Hadoop sees it, and its file system (local, HDFS, object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other trouble with the storage is raised."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches the glob ``pattern``."""
    hadoop_path, fs = _file_system(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class BatchLog:
    """Append-only Parquet log with one committed folder per batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
        """Write one batch, in folders by ``partition_by``; returns False when it was already committed."""
        spark, target = df.sparkSession, self.batch_path(batch_id)
        if path_exists(spark, target):
            return False
        attempt = f"{self.path}/{ATTEMPTS}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(attempt)
        source, fs = _file_system(spark, attempt)
        if not fs.rename(source, _file_system(spark, target)[0]):
            raise RuntimeError(f"batch {batch_id} could not be committed to {target}")
        return True

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch was committed."""
        return any_match(spark, f"{self.path}/{BATCH_COLUMN}=*")

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows, with ``batch_id`` as a column."""
        return spark.read.parquet(self.path)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The committed rows of one batch."""
        return spark.read.parquet(self.batch_path(batch_id))

    def read_after(self, spark: SparkSession, batch_id: int, last: int | None = None) -> DataFrame | None:
        """The rows of the batches that follow ``batch_id`` without a gap, up to ``last``.

        Only these batches' folders are looked at, however many there are before them.
        """
        paths, number = [], batch_id + 1
        while (last is None or number <= last) and path_exists(spark, self.batch_path(number)):
            paths.append(self.batch_path(number))
            number += 1
        return self._read_paths(spark, paths)

    def read_batches(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame | None:
        """The committed rows of some batches."""
        return self._read_paths(spark, [self.batch_path(batch_id) for batch_id in batch_ids])

    def _read_paths(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
        return spark.read.option("basePath", self.path).parquet(*paths) if paths else None


class KeyedTable:
    """A table keyed by ``key``, kept as a log of versioned updates.

    ``version`` names the column that orders updates of one key; by default it is
    the micro-batch number.  Rows whose ``deleted`` column is true are deletes.

    A long-running stream would make the log, and so every read, grow without
    end.  :meth:`compact` writes the table as of a batch into
    ``<path>.snapshots/batch_id=<n>``; reads then start from the newest snapshot and
    only look at the folders of the updates after it.  Batch numbers must follow each
    other without a gap, as those of a streaming query do.
    """

    def __init__(
        self,
        path: str,
        key: Sequence[str],
        version: str = BATCH_COLUMN,
        compact_every: int | None = None,
    ):
        self.log = BatchLog(path)
        self.snapshots = BatchLog(f"{path.rstrip('/')}.snapshots")
        self.key = list(key)
        self.version = version
        self.compact_every = compact_every

    @property
    def path(self) -> str:
        return self.log.path

    def upsert(self, updates: DataFrame, batch_id: int) -> bool:
        """Add one batch of updates (idempotent for a retried ``batch_id``).

        With ``compact_every`` set, every that many batches the table is also
        written as a snapshot, so reads stay proportional to the table.
        """
        written = self.log.write(updates, batch_id)
        every = self.compact_every
        if every and batch_id > 0 and batch_id % every == 0:
            self.compact(updates.sparkSession, batch_id)
        return written

    def _snapshot_id(self, spark: SparkSession, as_of: int | None) -> int | None:
        ids = [
            b for b in committed_batches(spark, self.snapshots.path) if as_of is None or b <= as_of
        ]
        return max(ids) if ids else None

    def _latest(
        self, spark: SparkSession, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Latest update per key with every payload column, deletes still flagged.

        ``only``, a DataFrame of key values, keeps just those keys (a null key
        matches a null key); it is joined before the aggregate, so the shuffle
        carries only their updates.
        """
        snap = self._snapshot_id(spark, as_of)
        if snap is None:
            updates = self.log.read(spark)
            if as_of is not None:
                updates = updates.filter(F.col(BATCH_COLUMN) <= F.lit(as_of))
        else:
            updates = self.snapshots.read_batch(spark, snap)
            recent = self.log.read_after(spark, snap, as_of)
            if recent is not None:
                updates = updates.unionByName(recent, allowMissingColumns=True)
        if only is not None:
            wanted = only.select(*[F.col(k).alias(f"_only_{k}") for k in self.key])
            match = [updates[k].eqNullSafe(wanted[f"_only_{k}"]) for k in self.key]
            updates = updates.join(wanted, on=match, how="left_semi")
        payload = [c for c in updates.columns if c not in self.key]
        latest = updates.groupBy(*self.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in payload]), _order(updates, self.version)).alias(
                "_latest"
            )
        )
        return latest.select(*self.key, "_latest.*")

    def current(
        self,
        spark: SparkSession,
        columns: Sequence[str] | None = None,
        as_of: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """The table as it stands (or after batch ``as_of``): latest update per key.

        One shuffle by key over the snapshot and later updates; partial
        aggregation keeps a hot key to one row per map task.  ``only`` restricts
        the table to the key values it holds (see :meth:`_latest`).
        """
        table = self._latest(spark, as_of, only)
        if DELETED_COLUMN in table.columns:
            table = table.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        keep = list(columns) if columns is not None else [
            c for c in table.columns if c != BATCH_COLUMN or self.version == BATCH_COLUMN
        ]
        return table.select(*keep)

    def compact(self, spark: SparkSession, batch_id: int) -> bool:
        """Write the latest updates as of ``batch_id`` as a snapshot (skipped when committed).

        Deletes are kept, so an older update that arrives again does not bring a key back.
        """
        return self.snapshots.write(self._latest(spark, as_of=batch_id), batch_id)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the committed ``batch_id=<n>`` folders under ``path``."""
    return numbers_in(spark, path, f"{BATCH_COLUMN}=")


def numbers_in(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """The numbers that follow ``prefix`` in the names of what ``path`` holds, in order."""
    root, fs = _file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    numbers = [name[len(prefix) :] for name in names if name.startswith(prefix)]
    return sorted(int(number) for number in numbers if number.isdigit())


def _order(updates: DataFrame, version: str) -> Column:
    """Order of updates: the version, then the batch, so a replayed batch ties cleanly."""
    if version == BATCH_COLUMN:
        return F.col(BATCH_COLUMN)
    return F.struct(F.col(version), F.col(BATCH_COLUMN))
