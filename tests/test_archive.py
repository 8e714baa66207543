"""The archive of all feeds: copies, restarts and late records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyfold.sources.feeds import read_feed
from keyfold.streaming import archive
from keyfold.streaming.archive_sql import FEED_ARCHIVE_SQL
from tests.conftest import data_root
from tests.sql_compare import assert_same_rows, same_rows
from tests.test_streaming import out_dir, stage


def test_archive_holds_every_record_once_after_a_restart(spark):
    source, folder, out = os.path.join(data_root(), "sf0.001"), out_dir(), out_dir()
    for parts in (range(2), range(2, 5)):  # the last part repeats the first
        for feed in archive.FEEDS:
            stage(folder, feed, parts, source)
        manifest = archive.run_feed_archive_stream(spark, folder, out)
    assert_same_rows(manifest, FEED_ARCHIVE_SQL, source)
    same_rows(manifest, archive.manifest_of(archive.archived(spark, out)).select(*manifest.columns))
    texts = archive.archived(spark, out).filter("feed = 'text_feed'").select("seq", "ts", "key", "value")
    same_rows(texts, read_feed(spark, source, "text_feed").distinct())
    one_day = archive.archived(spark, out).filter((F.col("feed") == "text_feed") & (F.col("day") == "2026-06-03"))
    assert "PartitionFilters: [isnotnull(feed" in one_day._jdf.queryExecution().toString()


def test_nothing_archived_yet(spark):
    assert archive.manifest_table(spark, out_dir()).count() == 0
