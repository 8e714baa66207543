"""Each station's running averages in order of measurement, corrected when a reading arrives late.

A late reading changes every row of its station after it, which may be years of rows.  So rows are
kept in slots of ``SLOT_MINUTES`` and hold the running count and sums within their slot only.
The totals of the slots stand in a small keyed table.  A late reading rewrites its own slot and that
slot's totals; the rows of later slots stay as they are.  :func:`timeline` adds the totals of
all earlier slots to each row.

No station is sorted as a whole, so one that sends a large share of all readings is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators import weather as W
from keyfold.sources.feeds import WEATHER_FEED, distinct_records_stream, read_feed_stream
from keyfold.sources.sinks import BATCH_COLUMN, BatchLog, KeyedTable
from keyfold.sources.workspace import run_dir
from keyfold.streaming.history import earlier_state
from keyfold.streaming.runner import AVAILABLE_NOW, COMPACT_EVERY, await_done, checkpoint, start_each_batch

SLOT_MINUTES = 60
SLOT = ["station", "slot"]
READING = ["seq", "ts", *SLOT, "temp_c", "humidity"]
SUMS = ["n", "temp_total", "humidity_total"]
TIMELINE_COLUMNS = ["seq", "ts", "station", "n", "temp_avg_f", "humidity_avg"]
TIMELINE_SCHEMA = "seq bigint, ts timestamp, station string, n bigint, temp_avg_f double, humidity_avg double"


def slot_table(out: str) -> KeyedTable:
    """Per station and slot the totals, and as batch_id the micro-batch that wrote the slot's rows last."""
    return KeyedTable(f"{out}/slots", key=SLOT, compact_every=COMPACT_EVERY)


def start_station_timeline(
    records: DataFrame, out: str, trigger: Mapping | None = None, slot_minutes: int = SLOT_MINUTES
) -> StreamingQuery:
    """Start keeping the timeline from any stream with the feed's columns; rejected records go to ``<out>/rejects``."""
    rows, rejected, slots = BatchLog(f"{out}/rows"), BatchLog(f"{out}/rejects"), slot_table(out)

    def stored(spark: SparkSession, touched: DataFrame, batch_id: int) -> DataFrame | None:
        """The readings stored so far in the slots that a micro-batch touches."""
        versions = earlier_state(slots, touched, SLOT, [*SLOT, BATCH_COLUMN], batch_id)
        if versions is None:
            return None
        versions = versions.persist()
        numbers = [row[0] for row in versions.select(BATCH_COLUMN).distinct().collect()]  # one for each batch at most
        written = rows.read_batches(spark, numbers)
        return None if written is None else written.join(versions, [*SLOT, BATCH_COLUMN], "left_semi").select(*READING)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            rejected.write(W.rejects(batch), batch_id)
            readings = batch.filter("accepted").select(*READING)
            before = stored(spark, readings.select(*SLOT), batch_id)
            readings = readings if before is None else readings.unionByName(before)
            in_order = Window.partitionBy(*SLOT).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            running = zip(SUMS, (F.count("seq"), F.sum("temp_c"), F.sum("humidity")))
            rows.write(readings.select(*READING, *[total.over(in_order).alias(name) for name, total in running]), batch_id)
            written = rows.read_batch(spark, batch_id).select("station", "slot", "temp_c", "humidity")
            slots.upsert(W.station_totals(written, "slot"), batch_id)
        finally:
            batch.unpersist()

    length = F.lit(slot_minutes * 60_000_000).cast("long")
    classified = W.classify_readings(distinct_records_stream(records))
    at = F.unix_micros("ts")
    typed = classified.withColumn("slot", at - F.pmod(at, length)).select(*READING, "value", "accepted", "reason")
    return start_each_batch(typed, handle, checkpoint(out, "timeline"), trigger)


def timeline(spark: SparkSession, out: str) -> DataFrame:
    """One row per accepted reading: seq, ts, station, n, temp_avg_f, humidity_avg up to it in order of ts and seq."""
    slots = slot_table(out)
    if not slots.log.exists(spark):
        return spark.createDataFrame([], TIMELINE_SCHEMA)
    earlier = Window.partitionBy("station").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.current(spark, columns=[*SLOT, BATCH_COLUMN, *SUMS]).select(
        *SLOT, BATCH_COLUMN, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in SUMS]
    )
    rows = BatchLog(f"{out}/rows").read(spark).join(before, [*SLOT, BATCH_COLUMN])
    n, temp, humidity = [F.col(name) + F.col(f"{name}_before") for name in SUMS]
    sums = rows.select("seq", "ts", "station", n.alias("n"), temp.alias("temp_sum_c"), humidity.alias("humidity_sum"))
    return W.averages(sums, "seq", "ts").select(*TIMELINE_COLUMNS)


def run_station_timeline_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Take all available input into the timeline and return it."""
    await_done(start_station_timeline(read_feed_stream(spark, source, WEATHER_FEED, max_files), out, AVAILABLE_NOW))
    return timeline(spark, out)


def stream_station_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Streaming running averages per station in order of measurement."""
    return run_station_timeline_stream(spark, source, run_dir(spark, "stream_station_timeline"))
