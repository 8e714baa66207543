"""Reports on spans of text: structs with start, end (exclusive) and kind, among others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(kinds: Sequence[str], column: str = "spans") -> list[Column]:
    """Number of spans of each of ``kinds``, a digest of those spans, and all spans as text."""
    counts = [F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter(column, lambda s: s["kind"].isin(*kinds))
    return [*counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col(column)).alias("spans")]
