"""Reference SQL (DuckDB) for the weather jobs, over a view named ``weather_feed``."""

from __future__ import annotations

from keyfold.plans.duckdb_fragments import running_sum, total, fields, java_text, number

# One row per record with its parsed fields and stage flags.
_CLASSIFIED = f"""
records AS (SELECT DISTINCT seq, ts, key, value FROM weather_feed),
split AS (SELECT seq, key, value, {fields('value')} AS p FROM records),
parsed AS (
  SELECT seq, key, value, len(p) AS nf, p[1] AS station, {number('p[2]')} AS temp_c,
         p[3] AS humidity_text, {number('p[3]')} AS humidity
  FROM split),
flags AS (
  SELECT *, (value IS NOT NULL AND nf >= 3 AND temp_c IS NOT NULL) AS well_formed
  FROM parsed),
classified AS (
  SELECT *, (well_formed AND temp_c >= 30) AS hot,
         (well_formed AND temp_c >= 30 AND humidity IS NOT NULL) AS accepted,
         (well_formed AND temp_c > 30 AND humidity IS NOT NULL) AS accepted_strict,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN nf < 3 THEN 'too_few_fields'
              WHEN temp_c IS NULL THEN 'bad_temperature'
              WHEN temp_c >= 30 AND humidity IS NULL THEN 'bad_humidity' END AS reason
  FROM flags)
"""

_REPORT = (
    "station || ' : Température Moyenne = ' || {t} || '°F, Humidité Moyenne = ' || {h} || '%'"
)


def _averages(accepted_flag: str) -> str:
    return f"""
WITH {_CLASSIFIED},
sums AS (
  SELECT station, count(*) AS n, {total('temp_c')} AS temp_sum_c,
         {total('humidity')} AS humidity_sum
  FROM classified WHERE {accepted_flag} GROUP BY station),
means AS (
  SELECT station, n, temp_sum_c / n * 9.0 / 5.0 + 32.0 AS temp_avg_f,
         humidity_sum / n AS humidity_avg FROM sums)
SELECT station, n, temp_avg_f, humidity_avg,
       {_REPORT.format(t=java_text('temp_avg_f'), h=java_text('humidity_avg'))} AS report
FROM means
"""


WEATHER_RELAY_SQL = "SELECT DISTINCT seq, ts, key, value FROM weather_feed"

WEATHER_READINGS_SQL = f"""
WITH {_CLASSIFIED}
SELECT seq, station, temp_c, humidity FROM classified WHERE well_formed
"""

WEATHER_REJECTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT seq, value, reason FROM classified WHERE reason IS NOT NULL
"""

WEATHER_HOT_SQL = f"""
WITH {_CLASSIFIED}
SELECT seq, key, value FROM classified WHERE hot
"""

WEATHER_FAHRENHEIT_SQL = f"""
WITH {_CLASSIFIED},
converted AS (
  SELECT seq, station, temp_c * 9.0 / 5.0 + 32.0 AS temp_f, humidity_text
  FROM classified WHERE hot)
SELECT seq, station, temp_f, station || ',' || {java_text('temp_f')} || ',' || humidity_text AS value
FROM converted
"""

STATION_SUMS_SQL = f"""
WITH {_CLASSIFIED}
SELECT station, count(*) AS n, {total('temp_c')} AS temp_sum_c,
       {total('humidity')} AS humidity_sum
FROM classified WHERE accepted GROUP BY station
"""

STATION_AVERAGES_SQL = _averages("accepted")

STATION_AVERAGES_STRICT_SQL = _averages("accepted_strict")

STATION_HISTORY_SQL = f"""
WITH {_CLASSIFIED},
running AS (
  SELECT seq, station,
         count(*) OVER (PARTITION BY station ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n,
         {running_sum('temp_c', 'station')} AS temp_sum_c,
         {running_sum('humidity', 'station')} AS humidity_sum
  FROM classified WHERE accepted),
means AS (
  SELECT seq, station, n, temp_sum_c / n * 9.0 / 5.0 + 32.0 AS temp_avg_f,
         humidity_sum / n AS humidity_avg FROM running)
SELECT seq, station, n, temp_avg_f, humidity_avg,
       {_REPORT.format(t=java_text('temp_avg_f'), h=java_text('humidity_avg'))} AS report
FROM means
"""

STATION_TIMELINE_SQL = f"""
WITH {_CLASSIFIED},
running AS (
  SELECT seq, r.ts, station,
         count(*) OVER (PARTITION BY station ORDER BY r.ts, seq ROWS UNBOUNDED PRECEDING) AS n,
         {running_sum('temp_c', 'station', 'r.ts, seq')} AS temp_sum_c,
         {running_sum('humidity', 'station', 'r.ts, seq')} AS humidity_sum
  FROM classified JOIN records r USING (seq) WHERE accepted)
SELECT seq, ts, station, n, temp_sum_c / n * 9.0 / 5.0 + 32.0 AS temp_avg_f, humidity_sum / n AS humidity_avg
FROM running
"""

STATION_DAILY_SQL = f"""
WITH {_CLASSIFIED},
sums AS (
  SELECT station, CAST(epoch_ms(epoch_ms(ts)) AS DATE) AS day, count(*) AS n,
         {total('temp_c')} AS temp_sum_c, {total('humidity')} AS humidity_sum
  FROM classified JOIN (SELECT DISTINCT seq, ts FROM weather_feed) USING (seq)
  WHERE accepted GROUP BY ALL)
SELECT station, day, n, temp_sum_c / n * 9.0 / 5.0 + 32.0 AS temp_avg_f,
       humidity_sum / n AS humidity_avg
FROM sums
"""

WEATHER_STAGE_COUNTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT count(*) AS records,
       count(*) FILTER (WHERE well_formed) AS well_formed,
       count(*) FILTER (WHERE hot) AS hot,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT CASE WHEN accepted THEN station END) AS stations
FROM classified
"""
