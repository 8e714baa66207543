"""Small feeds built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.feeds import FEED_SCHEMA

T0 = dt.datetime(2026, 6, 1)


def feed(spark: SparkSession, values, keys=None, seqs=None) -> DataFrame:
    """A feed with one record per value, in order; seq defaults to 1, 2, 3, ..."""
    keys = keys if keys is not None else [None] * len(values)
    seqs = seqs if seqs is not None else list(range(1, len(values) + 1))
    rows = [(s, T0 + dt.timedelta(seconds=s), k, v) for s, k, v in zip(seqs, keys, values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
