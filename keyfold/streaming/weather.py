"""Streaming jobs over a growing ``weather_feed``.

Records are deduplicated on ``seq`` in checkpointed state before anything else,
so a copy arriving in a later micro-batch, or after a restart, counts once.
Each micro-batch writes its rejected records and adds its totals to the keyed
station table, so the feed is read once and can be any stream with its columns.
The per-reading history runs the bucketed running-totals operator on every
micro-batch, starting from each station's totals after the batch before, and
appends one row per accepted reading.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators import weather as W
from keyfold.sources.feeds import FEED_SCHEMA, WEATHER_FEED, distinct_records_stream
from keyfold.sources.feeds import read_feed_stream
from keyfold.sources.sinks import BatchLog, KeyedTable
from keyfold.sources.workspace import run_dir
from keyfold.streaming.history import RunningHistory, RunningSums
from keyfold.streaming.runner import AVAILABLE_NOW, await_done, checkpoint
from keyfold.streaming.runner import start_each_batch, start_to_files

STATION_COLUMNS = ["station", "n", "temp_avg_f", "humidity_avg", "report"]
HISTORY_COLUMNS = ["seq", "station", "n", "temp_avg_f", "humidity_avg", "report"]
STATION_SCHEMA = "station string, n bigint, temp_avg_f double, humidity_avg double, report string"
DAILY_COLUMNS = ["station", "day", "n", "temp_avg_f", "humidity_avg"]
DAILY_SCHEMA = "station string, day date, n bigint, temp_avg_f double, humidity_avg double"


def start_weather_relay(records: DataFrame, out: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start relaying every record once to ``<out>/relay`` and logging records per micro-batch.

    ``<out>/batch_counts`` has one row per micro-batch (batch_id, records).  The records are
    counted while they are written.  Only after a crash between the two writes are those
    of the committed micro-batch counted again, from what it wrote.
    """
    relay, counts = BatchLog(f"{out}/relay"), BatchLog(f"{out}/batch_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, tap = batch.sparkSession, Observation()
        if relay.write(batch.observe(tap, F.count(F.lit(1)).alias("records")), batch_id):
            passed = tap.get["records"]
        else:
            passed = relay.read_batch(spark, batch_id).count()
        counts.write(spark.createDataFrame([(passed,)], "records bigint"), batch_id)

    return start_each_batch(distinct_records_stream(records), handle, checkpoint(out, "relay"), trigger)


def run_weather_relay_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Relay all available input and return what was relayed."""
    records = read_feed_stream(spark, source, WEATHER_FEED, max_files)
    await_done(start_weather_relay(records, out, AVAILABLE_NOW))
    relay = BatchLog(f"{out}/relay")
    if not relay.exists(spark):
        return spark.createDataFrame([], FEED_SCHEMA)
    return relay.read(spark).select("seq", "ts", "key", "value")


def stream_weather_relay(spark: SparkSession, source: str) -> DataFrame:
    """Streaming relay of the weather feed into an append sink."""
    return run_weather_relay_stream(spark, source, run_dir(spark, "stream_weather_relay"))


def start_weather_hot(
    records: DataFrame,
    out: str,
    trigger: Mapping | None = None,
    threshold: float = W.HOT_THRESHOLD_C,
    inclusive: bool = True,
) -> StreamingQuery:
    """Start appending the raw records of hot readings to the Parquet folder ``<out>/hot``."""
    hot = W.hot_records(W.classify_readings(distinct_records_stream(records), threshold, inclusive))
    return start_to_files(hot, f"{out}/hot", checkpoint(out, "hot"), trigger)


def run_weather_hot_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Filter all available input and return the hot records."""
    records = read_feed_stream(spark, source, WEATHER_FEED, max_files)
    await_done(start_weather_hot(records, out, AVAILABLE_NOW))
    return spark.read.parquet(f"{out}/hot").select("seq", "key", "value")


def stream_weather_hot(spark: SparkSession, source: str) -> DataFrame:
    """Streaming filter of the weather feed to records of at least 30 °C."""
    return run_weather_hot_stream(spark, source, run_dir(spark, "stream_weather_hot"))


def start_weather_fahrenheit(
    records: DataFrame,
    out: str,
    trigger: Mapping | None = None,
    threshold: float = W.HOT_THRESHOLD_C,
    inclusive: bool = True,
) -> StreamingQuery:
    """Start appending hot records rewritten in °F to the Parquet folder ``<out>/fahrenheit``."""
    classified = W.classify_readings(distinct_records_stream(records), threshold, inclusive)
    converted = W.fahrenheit_records(classified)
    return start_to_files(converted, f"{out}/fahrenheit", checkpoint(out, "fahrenheit"), trigger)


def run_weather_fahrenheit_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Convert all available input and return the converted records."""
    records = read_feed_stream(spark, source, WEATHER_FEED, max_files)
    await_done(start_weather_fahrenheit(records, out, AVAILABLE_NOW))
    return spark.read.parquet(f"{out}/fahrenheit").select("seq", "station", "temp_f", "value")


def stream_weather_fahrenheit(spark: SparkSession, source: str) -> DataFrame:
    """Streaming °F conversion of hot weather records."""
    return run_weather_fahrenheit_stream(spark, source, run_dir(spark, "stream_weather_fahrenheit"))


def running_averages(path: str, keys: list[str]) -> RunningSums:
    """Averages per ``keys``, the station first, kept in the keyed table at ``path``."""

    def finish(totals: DataFrame) -> DataFrame:
        sums = totals.withColumns(
            {"temp_sum_c": F.col("temp_total"), "humidity_sum": F.col("humidity_total")}
        )
        return W.averages(sums, *keys[1:], "temp_total", "humidity_total")

    return RunningSums(path, keys, ["n", "temp_total", "humidity_total"], finish)


def _start_averages(
    records: DataFrame,
    out: str,
    name: str,
    keys: list[str],
    trigger: Mapping | None,
    threshold: float,
    inclusive: bool,
) -> StreamingQuery:
    """Keep averages per ``keys`` in ``<out>/<name>`` and rejected records in ``<out>/rejects``."""
    classified = W.classify_readings(distinct_records_stream(records), threshold, inclusive)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    rejected = BatchLog(f"{out}/rejects")
    sums = running_averages(f"{out}/{name}", keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejected.write(W.rejects(batch), batch_id)
            sums.add(W.station_totals(batch.filter("accepted"), *keys[1:]), batch_id)
        finally:
            batch.unpersist()

    typed = classified.withColumn("day", day).select(
        "seq", "value", "station", "day", "temp_c", "humidity", "accepted", "reason"
    )
    return start_each_batch(typed, handle, checkpoint(out, name), trigger)


def start_station_averages(
    records: DataFrame,
    out: str,
    trigger: Mapping | None = None,
    threshold: float = W.HOT_THRESHOLD_C,
    inclusive: bool = True,
) -> StreamingQuery:
    """Start keeping the station table current from any stream with the feed's columns.

    Every micro-batch appends its rejected records to ``<out>/rejects`` and adds its
    accepted readings to the keyed table ``<out>/stations``, which :func:`station_table`
    reads at any time.  The query runs until stopped unless ``trigger`` says otherwise.
    """
    return _start_averages(records, out, "stations", ["station"], trigger, threshold, inclusive)


def station_table(spark: SparkSession, out: str) -> DataFrame:
    """The station table of a job that writes to ``out``, as it stands."""
    table = KeyedTable(f"{out}/stations", key=["station"])
    if not table.log.exists(spark):
        return spark.createDataFrame([], STATION_SCHEMA)
    return table.current(spark, columns=STATION_COLUMNS)


def run_station_averages_stream(
    spark: SparkSession,
    source: str,
    out: str,
    max_files: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Take all available input into the station table and return the table."""
    records = read_feed_stream(spark, source, WEATHER_FEED, max_files)
    await_done(start_station_averages(records, out, AVAILABLE_NOW, inclusive=inclusive))
    return station_table(spark, out)


def run_station_daily_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Take all available input into the table of averages per station and UTC day.

    A reading counts for the day of its own time, however late it arrives; the day's row
    in ``<out>/days`` is then corrected.
    """
    records = read_feed_stream(spark, source, WEATHER_FEED, max_files)
    keys = ["station", "day"]
    await_done(_start_averages(records, out, "days", keys, AVAILABLE_NOW, W.HOT_THRESHOLD_C, True))
    table = KeyedTable(f"{out}/days", key=keys)
    if not table.log.exists(spark):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return table.current(spark, columns=DAILY_COLUMNS)


def stream_station_daily(spark: SparkSession, source: str) -> DataFrame:
    """Streaming averages per station and calendar day, late readings included."""
    return run_station_daily_stream(spark, source, run_dir(spark, "stream_station_daily"))


def stream_station_averages(spark: SparkSession, source: str) -> DataFrame:
    """Streaming station averages upserted into a keyed station table."""
    return run_station_averages_stream(spark, source, run_dir(spark, "stream_station_averages"))


def start_station_history(
    records: DataFrame,
    out: str,
    trigger: Mapping | None = None,
    threshold: float = W.HOT_THRESHOLD_C,
    inclusive: bool = True,
) -> StreamingQuery:
    """Start appending one row per accepted reading with its station's running averages.

    The running count and sums carry over between micro-batches through
    the keyed totals table of :class:`RunningHistory`, so a restart continues
    them; within a micro-batch a hot station is cut into ``seq`` buckets.
    """
    classified = W.classify_readings(distinct_records_stream(records), threshold, inclusive)
    typed = W.accepted_readings(classified).select(
        "seq",
        "station",
        F.col("temp_c").alias("temp"),
        F.col("humidity").alias("humidity"),
    )

    def finish(running: DataFrame) -> DataFrame:
        sums = running.select(
            "seq",
            "station",
            "n",
            "temp_total",
            "humidity_total",
            F.col("temp_total").alias("temp_sum_c"),
            F.col("humidity_total").alias("humidity_sum"),
        )
        return W.averages(sums, "seq", "temp_total", "humidity_total")

    history = RunningHistory(
        f"{out}/history",
        keys=["station"],
        sums={"temp_total": "temp", "humidity_total": "humidity"},
        finish=finish,
    )
    return start_each_batch(typed, history.extend, checkpoint(out, "history"), trigger)


def station_history(spark: SparkSession, out: str) -> DataFrame:
    """The history of a job that writes to ``out``, as it stands."""
    rows = BatchLog(f"{out}/history/rows")
    if not rows.exists(spark):
        return spark.createDataFrame([], "seq long, " + STATION_SCHEMA)
    return rows.read(spark).select(*HISTORY_COLUMNS)


def run_station_history_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Take all available input into the history and return it."""
    records = read_feed_stream(spark, source, WEATHER_FEED, max_files)
    await_done(start_station_history(records, out, AVAILABLE_NOW))
    return station_history(spark, out)


def stream_station_history(spark: SparkSession, source: str) -> DataFrame:
    """Streaming station history: one update row per accepted reading."""
    return run_station_history_stream(spark, source, run_dir(spark, "stream_station_history"))
