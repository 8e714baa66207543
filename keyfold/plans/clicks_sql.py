"""Reference SQL (DuckDB) for the click jobs, over ``click_feed`` and ``count_changelog``."""

from __future__ import annotations

CLICKS_PER_USER_SQL = """
SELECT key AS "user", count(*) AS clicks
FROM (SELECT DISTINCT seq, key FROM click_feed) GROUP BY key
"""

CLICK_SESSIONS_SQL = """
WITH clicks AS (SELECT DISTINCT seq, ts, key FROM click_feed),
paused AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY key ORDER BY ts, seq) > INTERVAL 30 MINUTE AS opens
  FROM clicks),
numbered AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM paused)
SELECT key AS "user", min(ts) AS started, max(ts) AS ended, count(*) AS clicks
FROM numbered GROUP BY key, visit
"""

CLICKS_TOTAL_SQL = "SELECT count(DISTINCT seq) AS clicks FROM click_feed"

CLICK_HISTORY_SQL = """
SELECT seq, key AS "user",
       count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clicks
FROM (SELECT DISTINCT seq, key FROM click_feed)
"""

CLICK_COUNT_SERVICE_SQL = "SELECT count(DISTINCT seq) AS clicks FROM click_feed"

# Latest update per non-null key; a null or non-integer latest value deletes the key.
_LATEST = r"""
latest AS (
  SELECT key, value, seq
  FROM (SELECT DISTINCT seq, key, value FROM count_changelog WHERE key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
live AS (
  SELECT key AS "user",
         TRY_CAST(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS clicks,
         seq
  FROM latest WHERE regexp_full_match(value, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*'))
"""

CHANGELOG_LATEST_SQL = f"""
WITH {_LATEST}
SELECT "user", clicks, seq FROM live WHERE clicks IS NOT NULL
"""

CLICKS_TOTAL_FROM_CHANGELOG_SQL = f"""
WITH {_LATEST}
SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks FROM live
"""

# Updates whose count is below the count of the key's update just before (by seq).
CHANGELOG_STALE_REPLAYS_SQL = r"""
WITH updates AS (
  SELECT seq, key AS "user",
         CASE WHEN regexp_full_match(value, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT)
         END AS count
  FROM (SELECT DISTINCT seq, key, value FROM count_changelog WHERE key IS NOT NULL)),
paired AS (
  SELECT seq, "user", count,
         lag(count) OVER (PARTITION BY "user" ORDER BY seq) AS previous
  FROM updates)
SELECT seq, "user", previous, count FROM paired WHERE count < previous
"""

CLICK_COUNTS_AS_OF_SQL = r"""
WITH clicks AS (SELECT DISTINCT seq, ts, key FROM click_feed),
updates AS (
  SELECT seq, ts, key,
         CASE WHEN regexp_full_match(value, '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT)
         END AS count
  FROM (SELECT DISTINCT seq, ts, key, value FROM count_changelog)),
known AS (
  SELECT c.seq, max(u.seq) AS update_seq
  FROM clicks c JOIN updates u ON u.key = c.key AND u.ts <= c.ts GROUP BY c.seq)
SELECT c.seq, c.ts, c.key AS "user", u.count AS known_clicks, k.update_seq
FROM clicks c LEFT JOIN known k USING (seq) LEFT JOIN updates u ON u.seq = k.update_seq
"""
