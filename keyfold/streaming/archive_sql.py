"""Reference SQL (DuckDB) for the manifest of the archive of all feeds."""

from __future__ import annotations

from keyfold.streaming.archive import FEEDS


def _manifest(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records, min(seq) AS first_seq,
       max(seq) AS last_seq, CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM {feed}) GROUP BY ALL
"""


FEED_ARCHIVE_SQL = " UNION ALL ".join(map(_manifest, FEEDS))
