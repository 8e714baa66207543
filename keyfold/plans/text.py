"""Batch jobs over a whole ``text_feed``: normalisation, rule flags, moderation.

Every job is one narrow stage (read, normalise, test the rules) followed by the
deduplication of copies, which shuffles only the columns of the result.  The
moderation jobs write their clean and dead-letter tables in one pass, as the
two route partitions of one Parquet dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import text as T
from keyfold.sources.feeds import TEXT_FEED, distinct_records, read_feed
from keyfold.sources.sinks import write_table
from keyfold.sources.workspace import run_dir


def _feed(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, TEXT_FEED)


def _flags(spark: SparkSession, source: str) -> DataFrame:
    return T.rule_flags(_feed(spark, source))


def uppercase_relay(spark: SparkSession, source: str) -> DataFrame:
    """Write every record once with its value upper-cased, key unchanged."""
    out = run_dir(spark, "uppercase_relay")
    upper = distinct_records(T.uppercase(_feed(spark, source)))
    return write_table(upper, f"{out}/uppercase")


def text_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Each message with white space collapsed, ends trimmed, upper-cased."""
    return distinct_records(T.normalized(_feed(spark, source)))


def text_compact(spark: SparkSession, source: str) -> DataFrame:
    """Each message trimmed, with every white space character deleted, upper-cased."""
    return distinct_records(T.compacted(_feed(spark, source)))


def text_rule_flags(spark: SparkSession, source: str) -> DataFrame:
    """Each message's normalised text and its four rule flags."""
    return distinct_records(T.flag_columns(_flags(spark, source)))


def text_clean(spark: SparkSession, source: str) -> DataFrame:
    """Messages that break no rule, as normalised text."""
    return distinct_records(T.clean(_flags(spark, source)))


def text_dead_letter(spark: SparkSession, source: str) -> DataFrame:
    """Messages that break the repeated-X, blocklist or length rule, as coded."""
    return distinct_records(T.dead_letters(_flags(spark, source)))


def _write_routes(routed: DataFrame, out: str) -> DataFrame:
    """Write the clean and dead-letter tables as ``<out>/route=clean`` and
    ``<out>/route=dead_letter`` in one pass, and return both read back."""
    routed.write.mode("errorifexists").partitionBy("route").parquet(out)
    back = routed.sparkSession.read.schema(routed.schema).parquet(out)
    return back.select("seq", "key", "route", "text")


def run_text_moderation(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Moderate as coded into ``<out>/routes``; blank messages are written nowhere."""
    return _write_routes(distinct_records(T.moderate(_flags(spark, source))), f"{out}/routes")


def text_moderation(spark: SparkSession, source: str) -> DataFrame:
    """Route every message as coded: clean or dead letter, blank ones dropped."""
    return run_text_moderation(spark, source, run_dir(spark, "text_moderation"))


def run_text_moderation_lossless(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Moderate as specified into ``<out>/routes``; dead letters keep their value."""
    routed = distinct_records(T.moderate_lossless(_flags(spark, source)))
    return _write_routes(routed, f"{out}/routes")


def text_moderation_lossless(spark: SparkSession, source: str) -> DataFrame:
    """Route every message as specified: invalid ones unchanged to dead letters."""
    return run_text_moderation_lossless(spark, source, run_dir(spark, "text_moderation_lossless"))


def run_dead_letter_replay(
    spark: SparkSession, source: str, out: str, words: Sequence[str], limit: int
) -> DataFrame:
    """Moderate the dead letters of the lossless routing again with other settings.

    Messages that are now valid go, normalised, to the clean table of ``<out>/replayed``;
    the others stay dead letters, unchanged.
    """
    routed = run_text_moderation_lossless(spark, source, out)
    letters = routed.filter(F.col("route") == F.lit(T.DEAD_LETTER))
    again = T.rule_flags(letters.withColumnRenamed("text", "value"), words, limit)
    return _write_routes(T.moderate_lossless(again), f"{out}/replayed")


def dead_letter_replay(spark: SparkSession, source: str) -> DataFrame:
    """Dead letters after ``XXX`` left the word list and the limit rose to 280."""
    out = run_dir(spark, "dead_letter_replay")
    return run_dead_letter_replay(spark, source, out, ("HACK", "SPAM"), 280)


def text_route_counts(spark: SparkSession, source: str) -> DataFrame:
    """Messages per route under both routings, five rows."""
    return T.route_counts(distinct_records(T.routes(_flags(spark, source))))


__all__ = [
    "dead_letter_replay",
    "text_clean",
    "text_compact",
    "text_dead_letter",
    "text_moderation",
    "text_moderation_lossless",
    "text_normalize",
    "text_route_counts",
    "text_rule_flags",
    "uppercase_relay",
]
