"""Reference SQL (DuckDB) for the quarantine counts, over ``weather_feed`` and ``order_feed``."""

from __future__ import annotations

from keyfold.plans.orders_sql import ORDER_REJECTS_SQL
from keyfold.plans.weather_sql import WEATHER_REJECTS_SQL

REJECT_COUNTS_SQL = f"""
SELECT 'weather_feed' AS feed, reason, count(*) AS records FROM ({WEATHER_REJECTS_SQL}) GROUP BY reason
UNION ALL
SELECT 'order_feed' AS feed, reason, count(*) AS records FROM ({ORDER_REJECTS_SQL}) GROUP BY reason
"""
