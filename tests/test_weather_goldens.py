"""Weather parsing, filtering and averaging on hand-written records."""

from __future__ import annotations

import pytest

from keyfold.operators import weather as W
from keyfold.sources.feeds import distinct_records
from tests.helpers import feed


def classify(spark, values):
    rows = W.classify_readings(feed(spark, values)).orderBy("seq").collect()
    return rows


@pytest.mark.parametrize(
    "value,hot,reason",
    [
        ("S,30,50", True, None),
        ("S,29.99,50", False, None),
        ("S, 35 ,50", True, None),
        ("S,3.5e1,50", True, None),
        ("S,35,50,extra", True, None),
        (" S,35,50", True, None),
        (",35,50", True, None),
        ("S,35", False, "too_few_fields"),
        ("S,35,", False, "too_few_fields"),
        ("S,abc,50", False, "bad_temperature"),
        ("S,NaN,50", False, "bad_temperature"),
        ("S,inf,50", False, "bad_temperature"),
        ("S,Infinity,50", False, "bad_temperature"),
        ("S,35d,50", False, "bad_temperature"),
        ("S,3O.5,50", False, "bad_temperature"),
        (None, False, "null_value"),
        ("S,20,abc", False, None),
        ("S,35,abc", True, "bad_humidity"),
        ("S,35,,x", True, "bad_humidity"),
        ("S;35;50", False, "too_few_fields"),
        ("S,+30,50", True, None),
        ("S,-0.0,50", False, None),
        ("S,\t31.5 ,\t48", True, None),
    ],
)
def test_record_classification(spark, value, hot, reason):
    (row,) = classify(spark, [value])
    assert row["hot"] is hot
    assert row["reason"] == reason


def test_station_kept_exactly_as_written(spark):
    rows = classify(spark, [" S,35,50", "s,35,50", "S,35,50", ",35,50"])
    assert [r["station"] for r in rows] == [" S", "s", "S", ""]


def test_readme_example_end_to_end(spark):
    values = ["Station1,25.3,60", "Station2,35.0,50", "Station2,40.0,45", "Station1,32.0,70"]
    accepted = W.accepted_readings(W.classify_readings(feed(spark, values)))
    out = {r["station"]: r for r in W.averages(W.station_sums(W.station_totals(accepted))).collect()}
    assert out["Station2"]["temp_avg_f"] == 99.5 and out["Station2"]["humidity_avg"] == 47.5
    assert out["Station1"]["temp_avg_f"] == pytest.approx(89.6)
    assert out["Station1"]["humidity_avg"] == 70.0
    assert out["Station2"]["report"] == (
        "Station2 : Température Moyenne = 99.5°F, Humidité Moyenne = 47.5%"
    )


def test_fahrenheit_rewrite_copies_humidity_text(spark):
    rows = W.fahrenheit_records(W.classify_readings(feed(spark, ["S2,35.0,50", "S,37,n/a,x"])))
    got = {r["seq"]: r["value"] for r in rows.collect()}
    assert got == {1: "S2,95.0,50", 2: "S,98.6,n/a"}


def test_copies_count_once(spark):
    # Made-up records: seq 1 is delivered three times.
    records = feed(spark, ["S,40,50", "S,40,50", "S,40,50", "S,30,70"], seqs=[1, 1, 1, 2])
    accepted = distinct_records(W.accepted_readings(W.classify_readings(records)))
    (row,) = W.station_sums(W.station_totals(accepted)).collect()
    assert (row["n"], row["temp_sum_c"], row["humidity_sum"]) == (2, 70.0, 120.0)


def test_strict_threshold_drops_exactly_thirty(spark):
    classified = W.classify_readings(feed(spark, ["S,30,50", "S,3.0e1,50", "S,30.01,50"]), inclusive=False)
    assert [r["hot"] for r in classified.orderBy("seq").collect()] == [False, False, True]


def test_stage_counts_on_empty_input(spark):
    empty = W.classify_readings(feed(spark, []))
    (row,) = W.stage_counts(empty).collect()
    assert row.asDict() == {
        "records": 0, "well_formed": 0, "hot": 0, "accepted": 0, "rejected": 0, "stations": 0
    }


def test_fail_mode_stops_on_bad_humidity_only(spark):
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.errors import PySparkException

    from keyfold.plans.weather import run_station_averages

    def write(values, folder):
        rows = feed(spark, values).toPandas()
        pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), f"{folder}/weather_feed.parquet")

    good = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up readings: one cold record with a bad humidity is fine in fail mode.
    write(["S,35,50", "S,20,abc", "S,abc,1"], good)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = run_station_averages(spark, good, f"{out}/a", on_error="fail").collect()
    assert [(r["station"], r["n"]) for r in rows] == [("S", 1)]
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(["S,35,50", "S,35,abc"], bad)
    with pytest.raises(PySparkException):
        run_station_averages(spark, bad, f"{out}/b", on_error="fail").collect()
