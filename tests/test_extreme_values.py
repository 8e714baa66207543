"""Very large and small numbers, long white space, other locales, and feeds without routed messages."""

from __future__ import annotations

import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyfold.functions import java_text
from keyfold.operators import orders as O
from keyfold.operators import text as T
from keyfold.operators import weather as W
from keyfold.plans.text import run_text_moderation, run_text_moderation_lossless
from tests.helpers import feed


def test_sums_hold_very_large_and_small_numbers(spark):
    readings = W.accepted_readings(W.classify_readings(feed(spark, ["B,1e30,0.0000000001", "B,1e30,0.0000000002"])))
    (row,) = W.station_sums(W.station_totals(readings)).collect()
    assert row["temp_sum_c"] == pytest.approx(2e30) and row["humidity_sum"] == pytest.approx(3e-10)
    taxed = O.taxed_orders(O.large_orders(O.order_lines(O.classify_orders(feed(spark, ["A,1e30"])))))
    assert O.totals(taxed, "customer").first()["total"] == pytest.approx(1.1e30)


def test_upper_case_does_not_follow_the_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        records = feed(spark, ["é info ß"])
        assert T.uppercase(records).first()["value"] == "É INFO SS"
        assert T.normalized(records).first()[-1] == "É INFO SS"
    finally:
        locale.setDefault(before)


def test_trimming_takes_linear_time(spark):
    records = feed(spark, ["a" + " " * 200_000 + "b"])
    start = time.monotonic()
    assert T.compacted(records).first()[-1] == "AB"
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("run", [run_text_moderation, run_text_moderation_lossless])
def test_moderation_of_a_feed_without_routed_messages(spark, scratch, run):
    values = [] if run is run_text_moderation_lossless else ["  ", ""]
    feed(spark, values).write.parquet(f"{scratch}/text_feed.parquet")
    assert run(spark, scratch, f"{scratch}/out").count() == 0


def test_large_amounts_are_written_with_the_fewest_digits(spark):
    made = random.Random(8)
    values = [10 ** made.uniform(15.9, 24) for _ in range(4000)] + [2e23, 1e16, 1e23, -3.5e17, 1.65628087975980288e17, float("inf")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", java_text(F.col("v")).alias("text")).collect()
    for value, text in rows:
        if value == float("inf"):
            assert text == "Infinity"
            continue
        sign, digits, exponent = Decimal(repr(value)).normalize().as_tuple()
        digits = "".join(map(str, digits))
        scientific = f"{'-' * sign}{digits[0]}.{digits[1:] or '0'}E{exponent + len(digits) - 1}"
        assert text == scientific, (value, text)
