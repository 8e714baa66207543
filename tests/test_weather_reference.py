"""Weather jobs against their reference SQL on the generated feeds."""

from __future__ import annotations

import pytest

from keyfold.plans import weather as P
from keyfold.plans import weather_sql as S
from tests.sql_compare import assert_same_rows

CASES = [
    (P.weather_relay, S.WEATHER_RELAY_SQL),
    (P.weather_readings, S.WEATHER_READINGS_SQL),
    (P.weather_rejects, S.WEATHER_REJECTS_SQL),
    (P.weather_hot, S.WEATHER_HOT_SQL),
    (P.weather_fahrenheit, S.WEATHER_FAHRENHEIT_SQL),
    (P.station_sums, S.STATION_SUMS_SQL),
    (P.station_averages, S.STATION_AVERAGES_SQL),
    (P.station_averages_strict, S.STATION_AVERAGES_STRICT_SQL),
    (P.station_history, S.STATION_HISTORY_SQL),
    (P.weather_stage_counts, S.WEATHER_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0
