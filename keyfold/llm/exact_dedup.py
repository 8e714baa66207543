"""Exact deduplication of texts that stays even when one text has very many copies.

Equal texts meet in three stages, and each of them groups by the text itself, so
two texts with the same digest never merge:

1. every map task combines its own copies (the partial step of the aggregate);
2. the rest meets per digest and salt, which spreads a frequent text over tasks;
3. the winners of the salts, at most ``SALTS`` rows for a text, meet per digest.

Defined results: a null text counts as the empty text.  Of equal texts the largest
``doc_id`` stays; null ids lose to all others.  Rows that repeat both id and text
are one document: ``exact_copies`` marks all of them, ``drop_exact_copies`` returns
one.  An empty table gives an empty result, and further columns are ignored or
passed through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.tables import keep, read_table

SALTS = 8


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def with_digest(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))


def text_winners(rows: DataFrame) -> DataFrame:
    """One row per distinct text of (doc_id, text, digest): its largest id and its number of rows."""
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and the digest of its text.

    Documents find their winner by digest alone, without moving texts again.  Should
    different texts ever share a digest, those documents find it by text as well.
    """
    rows = with_digest(docs, digest)
    winners = keep(text_winners(rows).drop("text"), "exact-dedup")
    shared = winners.groupBy("digest").count().filter("count > 1").select("digest")
    ids = rows.select("doc_id", "digest")
    if shared.isEmpty():
        found = ids.join(winners, "digest")
    else:
        plain = ids.join(winners.join(shared, "digest", "left_anti"), "digest")
        clashing = rows.join(shared, "digest", "left_semi")
        by_text = clashing.join(text_winners(clashing), ["digest", "text"]).drop("text")
        found = plain.unionByName(by_text)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text; all columns stay as they are.

    The surviving rows are looked up by id and digest, so copies of one text are
    spread over all tasks.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row).select(
        "row", F.col("row.doc_id").alias("id"), sha256_hex(F.coalesce("row.text", F.lit(""))).alias("digest")
    )
    stay = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("stay_id"), "digest").distinct()
    match = rows["id"].eqNullSafe(stay["stay_id"]) & (rows["digest"] == stay["digest"])
    return rows.join(stay, match, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, over the whole documents table."""
    return exact_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
