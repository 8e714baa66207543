"""Batch jobs over a whole ``weather_feed``: readings, quarantine, station means.

Each public function takes a Spark session and the folder that holds the feed,
and returns a DataFrame.  Jobs that keep tables (relay, hot records, quarantine,
the station table) write them to a fresh run folder under the session's shared
checkpoint folder and return the written table read back.

Copies of a record are dropped after parsing and filtering, so only the
columns a result needs cross the network; aggregates combine map-side before
the shuffle by station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import weather as W
from keyfold.operators.running import plan_buckets, running_totals
from keyfold.sources.feeds import WEATHER_FEED, distinct_records, read_feed
from keyfold.sources.sinks import KeyedTable, write_table
from keyfold.sources.workspace import run_dir


def _classified(spark: SparkSession, source: str, inclusive: bool = True) -> DataFrame:
    return W.classify_readings(read_feed(spark, source, WEATHER_FEED), inclusive=inclusive)


def weather_relay(spark: SparkSession, source: str) -> DataFrame:
    """Copy every record once, all four columns unchanged, into a new table."""
    out = run_dir(spark, "weather_relay")
    records = distinct_records(read_feed(spark, source, WEATHER_FEED))
    return write_table(records, f"{out}/weather_relay")


def weather_readings(spark: SparkSession, source: str) -> DataFrame:
    """Typed readings (seq, station, temp_c, humidity) of well-formed records."""
    return distinct_records(W.readings(_classified(spark, source)))


def weather_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Write the quarantine table of records that cannot count, with reasons."""
    out = run_dir(spark, "weather_rejects")
    return write_table(distinct_records(W.rejects(_classified(spark, source))), f"{out}/rejects")


def weather_hot(spark: SparkSession, source: str) -> DataFrame:
    """Write the raw records of readings of at least 30 °C, unchanged."""
    out = run_dir(spark, "weather_hot")
    hot = distinct_records(W.hot_records(_classified(spark, source)))
    return write_table(hot, f"{out}/weather_hot")


def weather_fahrenheit(spark: SparkSession, source: str) -> DataFrame:
    """Hot records rewritten with the temperature in °F."""
    return distinct_records(W.fahrenheit_records(_classified(spark, source)))


def station_sums(spark: SparkSession, source: str) -> DataFrame:
    """Per-station count and sums of temperature and humidity over accepted readings."""
    accepted = distinct_records(W.accepted_readings(_classified(spark, source)))
    return W.station_sums(W.station_totals(accepted))


def run_station_averages(
    spark: SparkSession,
    source: str,
    out: str,
    inclusive: bool = True,
    on_error: str = "quarantine",
) -> DataFrame:
    """The station-average job: quarantine rejects, then upsert the station table.

    Writes ``<out>/rejects`` and the keyed station table ``<out>/stations``, and
    returns the station table as it stands after the run.  The feed is read and parsed
    once for both.  With ``on_error="fail"`` nothing is quarantined and a hot reading with a bad
    humidity stops the job instead.
    """
    classified = _classified(spark, source, inclusive)
    if on_error == "fail":
        return _upsert_stations(distinct_records(W.hot_readings_or_fail(classified)), out)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    rejected = F.col("reason").isNotNull()
    records = distinct_records(
        classified.filter(rejected | F.col("accepted")).select(
            "seq",
            F.when(rejected, F.col("value")).alias("value"),
            "station",
            "temp_c",
            "humidity",
            "accepted",
            "reason",
        )
    ).persist()
    try:
        write_table(W.rejects(records), f"{out}/rejects")
        return _upsert_stations(W.accepted_readings(records), out)
    finally:
        records.unpersist()


def _upsert_stations(accepted: DataFrame, out: str) -> DataFrame:
    table = KeyedTable(f"{out}/stations", key=["station"])
    table.upsert(W.averages(W.station_sums(W.station_totals(accepted))), batch_id=0)
    return table.current(
        accepted.sparkSession, columns=["station", "n", "temp_avg_f", "humidity_avg", "report"]
    )


def station_averages(spark: SparkSession, source: str) -> DataFrame:
    """Mean °F and humidity per station over readings of at least 30 °C."""
    return run_station_averages(spark, source, run_dir(spark, "station_averages"))


def station_averages_strict(spark: SparkSession, source: str) -> DataFrame:
    """Station averages counting only readings strictly above 30 °C."""
    return run_station_averages(
        spark, source, run_dir(spark, "station_averages_strict"), inclusive=False
    )


def station_history(spark: SparkSession, source: str) -> DataFrame:
    """Running station averages after every accepted reading, in seq order."""
    feed = read_feed(spark, source, WEATHER_FEED)
    buckets = plan_buckets(feed.select("seq"))
    accepted = W.accepted_readings(W.classify_readings(feed)).select(
        "seq",
        "station",
        F.col("temp_c").alias("temp"),
        F.col("humidity").alias("humidity"),
    )
    running = running_totals(
        accepted,
        keys=["station"],
        buckets=buckets,
        sums={"temp_total": "temp", "humidity_total": "humidity"},
    )
    return W.averages(_history_sums(running), "seq")


def _history_sums(running: DataFrame) -> DataFrame:
    return running.select(
        "seq",
        "station",
        "n",
        F.col("temp_total").alias("temp_sum_c"),
        F.col("humidity_total").alias("humidity_sum"),
    )


def weather_stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Record counts at each stage of the station-average job, in one row."""
    stages = _classified(spark, source).select(
        "seq", "station", "well_formed", "hot", "accepted", "reason"
    )
    return W.stage_counts(distinct_records(stages))
