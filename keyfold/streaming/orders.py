"""Streaming jobs over a growing ``order_feed``.

Each micro-batch appends its rejected records to a quarantine log and adds its
totals per label or per customer to a keyed totals table, so the feed is read once
and can be any stream with its columns.  The per-order history of running totals,
the finest grain of those updates, is appended one row per taxed
large order.  Started again with the same output folder, a job resumes from its
checkpoints: totals continue and no order is added twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators import orders as O
from keyfold.sources.feeds import ORDER_FEED, distinct_records_stream, read_feed_stream
from keyfold.sources.sinks import BatchLog, KeyedTable
from keyfold.sources.workspace import run_dir
from keyfold.streaming.history import RunningHistory, RunningSums
from keyfold.streaming.runner import AVAILABLE_NOW, await_done, checkpoint, start_each_batch

TOTAL_COLUMNS = ["n", "total", "total_text"]


def start_order_totals(
    records: DataFrame,
    out: str,
    key: str,
    trigger: Mapping | None = None,
    threshold: float = O.LARGE_ORDER,
    tax_rate: float = O.TAX_RATE,
) -> StreamingQuery:
    """Start keeping totals per ``key`` from any stream with the feed's columns.

    Every micro-batch appends its rejected records to ``<out>/rejects`` and adds its taxed
    large orders to the keyed table ``<out>/totals``, which :func:`totals_table` reads at
    any time.  The query runs until stopped unless ``trigger`` says otherwise.
    """
    classified = O.classify_orders(distinct_records_stream(records)).drop("ts", "key")
    rejected = BatchLog(f"{out}/rejects")
    sums = RunningSums(f"{out}/totals", [key], ["n", "total"], O.with_total_text)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejected.write(O.rejects(batch), batch_id)
            large = O.large_orders(O.order_lines(batch), threshold)
            taxed = O.taxed_orders(large, tax_rate)
            sums.add(O.totals(taxed, key).select(key, "n", "total"), batch_id)
        finally:
            batch.unpersist()

    return start_each_batch(classified, handle, checkpoint(out, "totals"), trigger)


def totals_table(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The totals table of a job that writes to ``out``, as it stands."""
    table = KeyedTable(f"{out}/totals", key=[key])
    if not table.log.exists(spark):
        return spark.createDataFrame([], f"{key} string, n bigint, total double, total_text string")
    return table.current(spark, columns=[key, *TOTAL_COLUMNS])


def run_order_totals_stream(
    spark: SparkSession, source: str, out: str, key: str, max_files: int | None = None
) -> DataFrame:
    """Take all available input into the totals table and return the table."""
    records = read_feed_stream(spark, source, ORDER_FEED, max_files)
    await_done(start_order_totals(records, out, key, AVAILABLE_NOW))
    return totals_table(spark, out, key)


def stream_order_totals_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Streaming per-label totals of taxed large orders."""
    out = run_dir(spark, "stream_order_totals_by_label")
    return run_order_totals_stream(spark, source, out, "label")


def stream_order_totals_by_customer(spark: SparkSession, source: str) -> DataFrame:
    """Streaming per-customer totals of taxed large orders."""
    out = run_dir(spark, "stream_order_totals_by_customer")
    return run_order_totals_stream(spark, source, out, "customer")


def start_order_history(
    records: DataFrame,
    out: str,
    key: str,
    trigger: Mapping | None = None,
    threshold: float = O.LARGE_ORDER,
    tax_rate: float = O.TAX_RATE,
) -> StreamingQuery:
    """Start appending one row per taxed large order with its ``key``'s running total.

    Rows go to the batch log ``<out>/history/rows`` (seq, key, n, total,
    total_text); each micro-batch starts from the totals after the batch before,
    so a restart continues them and a hot key is split into ``seq`` buckets.
    """
    lines = O.order_lines(O.classify_orders(distinct_records_stream(records)))
    orders = O.taxed_orders(O.large_orders(lines, threshold), tax_rate).select("seq", key, "taxed")

    def finish(running: DataFrame) -> DataFrame:
        total = F.col("running_total").alias("total")
        return O.with_total_text(running.select("seq", key, "n", "running_total", total))

    history = RunningHistory(
        f"{out}/history", keys=[key], sums={"running_total": "taxed"}, finish=finish
    )
    return start_each_batch(orders, history.extend, checkpoint(out, "history"), trigger)


def order_history(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The history of a job that writes to ``out``, as it stands."""
    rows = BatchLog(f"{out}/history/rows")
    if not rows.exists(spark):
        return spark.createDataFrame(
            [], f"seq bigint, {key} string, n bigint, total double, total_text string"
        )
    return rows.read(spark).select("seq", key, *TOTAL_COLUMNS)


def run_order_history_stream(
    spark: SparkSession, source: str, out: str, key: str, max_files: int | None = None
) -> DataFrame:
    """Take all available input into the history and return it."""
    records = read_feed_stream(spark, source, ORDER_FEED, max_files)
    await_done(start_order_history(records, out, key, AVAILABLE_NOW))
    return order_history(spark, out, key)


def stream_order_history_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Streaming per-order history of running totals per label."""
    out = run_dir(spark, "stream_order_history_by_label")
    return run_order_history_stream(spark, source, out, "label")


def stream_order_history_by_customer(spark: SparkSession, source: str) -> DataFrame:
    """Streaming per-order history of each customer's running total."""
    out = run_dir(spark, "stream_order_history_by_customer")
    return run_order_history_stream(spark, source, out, "customer")
