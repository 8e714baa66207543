"""Moderation whose word list is a table that changes while the job runs.

Messages are routed as specified: a blank, blocked or too long one is a dead letter with
its original text, any other is clean with its normalised text.  The listed words may number
millions, so they are no pattern: the words of a micro-batch are joined to the list.

The list is read again for every micro-batch.  What changed is kept in ``<out>/words``,
so a retried micro-batch sees the list of its first attempt.  When words were taken off the
list, the dead letters that hold one of them are moderated again, and only those.  Letters
that are now valid are released to the clean messages; clean messages stay clean.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.text import MAX_LENGTH
from keyfold.operators import text as T
from keyfold.sources.feeds import distinct_records_stream
from keyfold.sources.sinks import DELETED_COLUMN, BatchLog, KeyedTable
from keyfold.streaming.runner import COMPACT_EVERY, checkpoint, start_each_batch

MESSAGE_SCHEMA = "seq bigint, key string, route string, text string"


def listed_words_in(messages: DataFrame, words: DataFrame) -> DataFrame:
    """``messages`` (seq, text, ...) with ``found``, the listed ``words`` (word) among their space-separated pieces.

    Each message sends a word once.  Spark broadcasts a short list; with a long one it joins by word.
    """
    pieces = messages.select("seq", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
    found = pieces.join(words.select("word").distinct(), "word").groupBy("seq").agg(F.array_sort(F.collect_set("word")).alias("found"))
    none = F.array().cast("array<string>")
    return messages.join(found, "seq", "left").withColumn("found", F.coalesce("found", none))


class WordList:
    """The listed words as every micro-batch saw them."""

    def __init__(self, path: str):
        self.table = KeyedTable(path, key=["word"], compact_every=COMPACT_EVERY)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], "word string")
        return self.table.current(spark, columns=["word"], as_of=batch_id - 1)

    def update(self, words: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Take over ``words`` (word) for a micro-batch; returns its list and the words taken off it."""
        spark = words.sparkSession
        words = words.select("word").filter(F.col("word").isNotNull()).distinct()
        before = self.before(spark, batch_id)
        added = words.join(before, "word", "left_anti").withColumn(DELETED_COLUMN, F.lit(False))
        removed = before.join(words, "word", "left_anti").withColumn(DELETED_COLUMN, F.lit(True))
        self.table.upsert(added.unionByName(removed), batch_id)
        changes = self.table.log.read_batch(spark, batch_id)
        return self.table.current(spark, columns=["word"], as_of=batch_id), changes.filter(DELETED_COLUMN).select("word")


def start_moderation(
    records: DataFrame,
    out: str,
    words: Callable[[SparkSession], DataFrame],
    limit: int = MAX_LENGTH,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Start moderating any stream with the feed's columns; ``words`` reads the current list (word, upper case).

    Clean messages go to ``<out>/clean``, dead letters to ``<out>/dead_letter`` and the dead letters that
    a changed list allows to ``<out>/released``; :func:`moderated` puts them together.
    """
    clean, letters, released = (BatchLog(f"{out}/{name}") for name in ("clean", "dead_letter", "released"))
    used = WordList(f"{out}/words")

    def release(spark: SparkSession, removed: DataFrame, listed: DataFrame, batch_id: int) -> DataFrame:
        """Earlier dead letters with a removed word that break no rule any more: seq, key, text."""
        held = letters.read(spark).filter(f"batch_id < {batch_id} AND NOT blank AND NOT too_long").select("seq", "key", "text")
        again = listed_words_in(held, removed).filter("size(found) > 0").drop("found")
        valid = listed_words_in(again, listed).filter("size(found) = 0")
        earlier = released.read(spark).filter(f"batch_id < {batch_id}")
        return valid.join(earlier, "seq", "left_anti").select("seq", "key", "text")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed, removed = used.update(words(spark), batch_id)
        batch.persist()
        try:
            checked = listed_words_in(batch, listed).persist()
            invalid = F.col("blank") | F.col("too_long") | (F.size("found") > 0)
            clean.write(checked.filter(~invalid).select("seq", "key", "text"), batch_id)
            letters.write(checked.filter(invalid).drop("found"), batch_id)
            checked.unpersist()
        finally:
            batch.unpersist()
        if batch_id == 0 or removed.isEmpty():
            released.write(spark.createDataFrame([], "seq bigint, key string, text string"), batch_id)
        else:
            released.write(release(spark, removed, listed, batch_id), batch_id)

    flags = T.rule_flags(distinct_records_stream(records), limit=limit)
    messages = flags.select("seq", "key", "value", "text", "blank", "too_long")
    return start_each_batch(messages, handle, checkpoint(out, "moderation"), trigger)


def moderated(spark: SparkSession, out: str) -> DataFrame:
    """Every message once, as the job has it now: seq, key, route, text."""
    clean, letters, released = (BatchLog(f"{out}/{name}") for name in ("clean", "dead_letter", "released"))
    if not released.exists(spark):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    allowed = released.read(spark).select("seq", "key", "text")
    valid = clean.read(spark).select("seq", "key", "text").unionByName(allowed)
    dead = letters.read(spark).join(allowed.select("seq"), "seq", "left_anti")
    return valid.select("seq", "key", F.lit(T.CLEAN).alias("route"), "text").unionByName(
        dead.select("seq", "key", F.lit(T.DEAD_LETTER).alias("route"), F.col("value").alias("text"))
    )
