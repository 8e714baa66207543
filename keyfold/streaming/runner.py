"""Starting streaming queries, and running them to the end of their input.

Every ``start_*`` function of the jobs takes any stream with a feed's columns and runs until
stopped, unless its ``trigger`` says otherwise; the ``run_*`` functions take what a folder holds
and end.  Every job keeps its checkpoints under ``<out>/checkpoints/<name>``.  Started
again with the same ``out``, a job resumes from the checkpoint: records already
processed are not read again, and the state of aggregates carries over.

Append outputs use Spark's file sink, whose commit log makes each micro-batch
land exactly once.  Keyed update outputs go through ``foreachBatch`` into a
:class:`~keyfold.sources.sinks.KeyedTable` or
:class:`~keyfold.sources.sinks.BatchLog`, which ignore a retried micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyfold.sources.sinks import numbers_in

# Micro-batches between snapshots of a keyed output table.
COMPACT_EVERY = 50
# Trigger of a job that ends when it has taken all input there is.
AVAILABLE_NOW = {"availableNow": True}


def checkpoint(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/checkpoints/{name}"


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed all input available at its start."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
    return query


def start_to_files(df: DataFrame, sink: str, ck: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start appending ``df`` to the Parquet sink at ``sink``, exactly once; ``trigger`` as for :func:`start_each_batch`."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", sink)
    writer = writer.option("checkpointLocation", ck)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_each_batch(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    ck: str,
    trigger: Mapping | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start handing every micro-batch of ``df`` to ``handle(batch, batch_id)``.

    ``trigger`` holds the arguments of Spark's ``trigger``, such as
    ``{"processingTime": "10 seconds"}``; without it the query runs until stopped, one
    micro-batch after another.
    """
    begun = numbers_in(df.sparkSession, f"{ck}/offsets")

    def handle_whole(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in begun:
            return handle(batch, batch_id)
        # A retry may find its output committed and read nothing, but Spark needs the batch's state.
        batch.persist()
        try:
            batch.count()
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle_whole)
    writer = writer.option("checkpointLocation", ck)
    return (writer.trigger(**trigger) if trigger else writer).start()
