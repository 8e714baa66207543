"""Reference SQL (DuckDB) for the text jobs, over a view named ``text_feed``."""

from __future__ import annotations

from keyfold.plans.duckdb_fragments import compact, normalize, upper_full, utf16_length

# One row per record with its normalised text and the four rule flags.
_FLAGS = f"""
records AS (SELECT DISTINCT seq, key, value FROM text_feed),
normal AS (SELECT seq, key, value, coalesce({normalize('value')}, '') AS text FROM records),
flags AS (
  SELECT seq, key, value, text,
         text = '' AS blank,
         (contains(text, 'XX') AND NOT regexp_matches(text, '[\\x{{85}}\\x{{2028}}\\x{{2029}}]'))
           AS repeated_x,
         list_has_any(string_split(text, ' '), ['HACK', 'SPAM', 'XXX']) AS blocked,
         {utf16_length('text')} > 100 AS too_long
  FROM normal)
"""

UPPERCASE_RELAY_SQL = f"SELECT DISTINCT seq, key, {upper_full('value')} AS value FROM text_feed"

TEXT_NORMALIZE_SQL = f"""
SELECT seq, key, {normalize('value')} AS text FROM (SELECT DISTINCT seq, key, value FROM text_feed)
"""

TEXT_COMPACT_SQL = f"""
SELECT seq, key, {compact('value')} AS text FROM (SELECT DISTINCT seq, key, value FROM text_feed)
"""

TEXT_RULE_FLAGS_SQL = f"""
WITH {_FLAGS}
SELECT seq, key, text, blank, repeated_x, blocked, too_long FROM flags
"""

TEXT_CLEAN_SQL = f"""
WITH {_FLAGS}
SELECT seq, key, text FROM flags
WHERE NOT (blank OR repeated_x OR blocked OR too_long)
"""

TEXT_DEAD_LETTER_SQL = f"""
WITH {_FLAGS}
SELECT seq, key, text FROM flags WHERE repeated_x OR blocked OR too_long
"""

TEXT_MODERATION_SQL = f"""
WITH {_FLAGS}
SELECT seq, key,
       CASE WHEN repeated_x OR blocked OR too_long THEN 'dead_letter' ELSE 'clean' END AS route,
       text
FROM flags WHERE repeated_x OR blocked OR too_long OR NOT blank
"""

TEXT_MODERATION_LOSSLESS_SQL = f"""
WITH {_FLAGS}
SELECT seq, key,
       CASE WHEN blank OR blocked OR too_long THEN 'dead_letter' ELSE 'clean' END AS route,
       CASE WHEN blank OR blocked OR too_long THEN value ELSE text END AS text
FROM flags
"""

TEXT_ROUTE_COUNTS_SQL = f"""
WITH {_FLAGS},
routed AS (
  SELECT CASE WHEN repeated_x OR blocked OR too_long THEN 'dead_letter'
              WHEN NOT blank THEN 'clean' ELSE 'dropped' END AS coded,
         CASE WHEN blank OR blocked OR too_long THEN 'dead_letter' ELSE 'clean' END AS lossless
  FROM flags),
expected(mode, route) AS (
  VALUES ('as_coded', 'clean'), ('as_coded', 'dead_letter'), ('as_coded', 'dropped'),
         ('lossless', 'clean'), ('lossless', 'dead_letter')),
counted AS (
  SELECT 'as_coded' AS mode, coded AS route, count(*) AS records FROM routed GROUP BY coded
  UNION ALL
  SELECT 'lossless', lossless, count(*) FROM routed GROUP BY lossless)
SELECT e.mode, e.route, CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM expected e LEFT JOIN counted c ON e.mode = c.mode AND e.route = c.route
"""

DEAD_LETTER_REPLAY_SQL = f"""
WITH {_FLAGS},
replayed AS (
  SELECT seq, key, value, text,
         blank OR list_has_any(string_split(text, ' '), ['HACK', 'SPAM'])
           OR {utf16_length('text')} > 280 AS invalid
  FROM flags WHERE blank OR blocked OR too_long)
SELECT seq, key, CASE WHEN invalid THEN 'dead_letter' ELSE 'clean' END AS route,
       CASE WHEN invalid THEN value ELSE text END AS text
FROM replayed
"""
