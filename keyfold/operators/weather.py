"""Weather readings: parsing, quarantine, hot-reading filter, °F rewrite, station means.

A weather record's value is ``station,temperature_c,humidity_pct``.  It is
well-formed when the value is not null, at least three fields remain after
trailing empty fields are dropped, and the temperature is a number
(:mod:`keyfold.functions.numbers`).  Further fields and the key are ignored and the
station is kept exactly as written.  A reading is *hot* at 30 °C or more, and
*accepted* when it is hot and its humidity is a number; accepted readings feed
the station averages.

Every function here is a narrow projection or filter except the two aggregates,
and works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import field, field_count, java_text
from keyfold.functions import parse_number, split_fields, with_column_once

# Temperature, in °C, from which a reading is hot.
HOT_THRESHOLD_C = 30.0
# Fields of a weather value: station, temperature, humidity.
WEATHER_FIELDS = 3

# Reasons a record is set aside, in the order they are tested.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TEMPERATURE = "bad_temperature"
BAD_HUMIDITY = "bad_humidity"

# Station report: "<station> : Température Moyenne = <F>°F, Humidité Moyenne = <H>%".
REPORT_PARTS = (" : Température Moyenne = ", "°F, Humidité Moyenne = ", "%")


def is_hot(temp_c: Column, threshold: float = HOT_THRESHOLD_C, inclusive: bool = True) -> Column:
    """Hot-reading test; ``inclusive=False`` gives the strict "above 30 °C" reading."""
    return temp_c >= F.lit(threshold) if inclusive else temp_c > F.lit(threshold)


def classify_readings(
    feed: DataFrame, threshold: float = HOT_THRESHOLD_C, inclusive: bool = True
) -> DataFrame:
    """Add the parsed fields and the stage flags of every weather record.

    Added columns: ``station``, ``temp_c``, ``humidity`` (null when not a number),
    ``humidity_text`` (the third field as written), ``well_formed``, ``hot``,
    ``accepted`` and ``reason`` (null unless the record is set aside).
    """
    fields = F.col("_fields")
    split = with_column_once(feed, "_fields", split_fields(F.col("value"), WEATHER_FIELDS + 1))
    parsed = with_column_once(
        split,
        "_p",
        F.struct(
            field_count(fields).alias("n_fields"),
            field(fields, 0).alias("station"),
            parse_number(field(fields, 1)).alias("temp_c"),
            field(fields, 2).alias("humidity_text"),
            parse_number(field(fields, 2)).alias("humidity"),
        ),
    )
    n_fields, temp_c, humidity = F.col("_p.n_fields"), F.col("_p.temp_c"), F.col("_p.humidity")
    well_formed = F.col("value").isNotNull() & (n_fields >= WEATHER_FIELDS) & temp_c.isNotNull()
    hot = well_formed & is_hot(temp_c, threshold, inclusive)
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(n_fields < WEATHER_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(temp_c.isNull(), F.lit(BAD_TEMPERATURE))
        .when(hot & humidity.isNull(), F.lit(BAD_HUMIDITY))
    )
    return parsed.select(
        *[F.col(c) for c in feed.columns],
        F.col("_p.station").alias("station"),
        temp_c.alias("temp_c"),
        F.col("_p.humidity_text").alias("humidity_text"),
        humidity.alias("humidity"),
        well_formed.alias("well_formed"),
        hot.alias("hot"),
        (hot & humidity.isNotNull()).alias("accepted"),
        reason.alias("reason"),
    )


def readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the well-formed records: seq, station, temp_c, humidity."""
    return classified.filter("well_formed").select("seq", "station", "temp_c", "humidity")


def rejects(classified: DataFrame) -> DataFrame:
    """Records that cannot count in station averages, with the first failing reason."""
    return classified.filter(F.col("reason").isNotNull()).select("seq", "value", "reason")


def hot_records(classified: DataFrame) -> DataFrame:
    """Raw records of hot readings, unchanged: seq, key, value."""
    return classified.filter("hot").select("seq", "key", "value")


def fahrenheit(temp_c: Column) -> Column:
    """°C to °F, evaluated left to right in double precision."""
    return temp_c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def fahrenheit_records(classified: DataFrame) -> DataFrame:
    """Hot records rewritten as ``station,temp_f,humidity-as-written``.

    Columns: seq, station, temp_f, value.  Fields after the third are dropped.
    """
    temp_f = fahrenheit(F.col("temp_c"))
    return classified.filter("hot").select(
        "seq",
        "station",
        temp_f.alias("temp_f"),
        F.concat_ws(",", F.col("station"), java_text(temp_f), F.col("humidity_text")).alias(
            "value"
        ),
    )


def accepted_readings(classified: DataFrame) -> DataFrame:
    """Accepted readings (hot, numeric humidity): seq, station, temp_c, humidity."""
    return classified.filter("accepted").select("seq", "station", "temp_c", "humidity")


def hot_readings_or_fail(classified: DataFrame) -> DataFrame:
    """Hot readings, failing the query on the first one whose humidity is not a number.

    The error is raised from inside the humidity column itself, so it fires
    exactly on the rows that reach the aggregate, whatever order Catalyst gives
    the filters.
    """
    message = F.concat(
        F.lit("weather record with a bad humidity at seq "), F.col("seq").cast("string"),
        F.lit(": "), F.col("value"),
    )
    humidity = F.when(F.col("humidity").isNotNull(), F.col("humidity")).otherwise(
        F.raise_error(message).cast("double")
    )
    return classified.filter("hot").select("seq", "station", "temp_c", humidity.alias("humidity"))


def station_totals(accepted: DataFrame, *also: str) -> DataFrame:
    """Count and sums of temperature and humidity per station (and columns ``also``).

    Partial aggregation runs before the shuffle by station, so a station with a
    large share of the readings costs one row per map task in the exchange.
    """
    return accepted.groupBy("station", *also).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temp_c").alias("temp_total"),
        F.sum("humidity").alias("humidity_total"),
    )


def station_sums(totals: DataFrame) -> DataFrame:
    """Per-station sums as doubles: station, n, temp_sum_c, humidity_sum."""
    return totals.select(
        "station",
        "n",
        F.col("temp_total").alias("temp_sum_c"),
        F.col("humidity_total").alias("humidity_sum"),
    )


def report(station: Column, temp_avg_f: Column, humidity_avg: Column) -> Column:
    """The station report line, numbers written as Java writes doubles."""
    before_temp, before_humidity, after = REPORT_PARTS
    return F.concat(
        station,
        F.lit(before_temp),
        java_text(temp_avg_f),
        F.lit(before_humidity),
        java_text(humidity_avg),
        F.lit(after),
    )


def averages(sums: DataFrame, *leading: str) -> DataFrame:
    """Means from ``station, n, temp_sum_c, humidity_sum`` plus the report line.

    The °C mean is converted to °F after averaging.  ``leading`` columns (such as
    ``seq`` for a history) are kept in front.
    """
    temp_avg_f = fahrenheit(F.col("temp_sum_c") / F.col("n"))
    humidity_avg = F.col("humidity_sum") / F.col("n")
    return sums.select(
        *leading,
        "station",
        "n",
        temp_avg_f.alias("temp_avg_f"),
        humidity_avg.alias("humidity_avg"),
    ).withColumn("report", report(F.col("station"), F.col("temp_avg_f"), F.col("humidity_avg")))


def stage_counts(classified_distinct: DataFrame) -> DataFrame:
    """One row of record counts per stage of the station-average job.

    Expects one row per record with the stage flags and station.  Counts are 0
    on empty input.
    """
    accepted_station = F.when(F.col("accepted"), F.col("station"))
    return classified_distinct.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("well_formed")).alias("well_formed"),
        F.count_if(F.col("hot")).alias("hot"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_distinct(accepted_station).alias("stations"),
    )
