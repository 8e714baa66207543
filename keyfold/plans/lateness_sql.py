"""Reference SQL (DuckDB) for the lateness of every feed."""

from __future__ import annotations

from keyfold.plans.lateness import FEEDS, WAIT_MINUTES


def _late(feed: str, minutes: int) -> str:
    return f"""
SELECT '{feed}' AS feed, {minutes} AS wait_minutes, count(*) AS records,
       count(*) FILTER (newest - ts > INTERVAL {minutes} MINUTE) AS late
FROM (SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM (SELECT DISTINCT seq, ts FROM {feed}))
"""


FEED_LATENESS_SQL = " UNION ALL ".join(_late(feed, minutes) for feed in FEEDS for minutes in WAIT_MINUTES)
