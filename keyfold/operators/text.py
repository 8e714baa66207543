"""Text records: upper-casing, normalisation, moderation rules and routing.

Moderation tests the *normalised* text ``n``: white space runs collapsed to one
space, both ends trimmed, upper-cased (:mod:`keyfold.functions.text`).  A null
value counts as empty.  Four rules:

``blank``       nothing is left after normalising;
``repeated_x``  two adjacent ``X`` (so ``EXXON`` matches);
``blocked``     a space-separated piece equals ``HACK``, ``SPAM`` or ``XXX``;
``too_long``    more than 100 UTF-16 code units.

Two routings exist.  *As coded*, a message breaking ``repeated_x``, ``blocked`` or
``too_long`` is a dead letter carrying ``n``, a blank one is dropped and the rest
is clean.  *Lossless*, a message that is blank, blocked or too long is a dead
letter carrying its original value, and every other message is clean with
``n``; no message is lost and ``repeated_x`` is not used.

All functions are narrow projections or filters: no shuffle, batch or stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import compact, has_blocked_word, has_repeated_x, is_blank, is_too_long
from keyfold.functions import normalize, with_column_once
from keyfold.functions.text import BLOCKED_WORDS, MAX_LENGTH, upper

CLEAN = "clean"
DEAD_LETTER = "dead_letter"
DROPPED = "dropped"
AS_CODED = "as_coded"
LOSSLESS = "lossless"


def uppercase(feed: DataFrame) -> DataFrame:
    """seq, key, value upper-cased; nothing trimmed, null stays null."""
    return feed.select("seq", "key", upper(F.col("value")).alias("value"))


def normalized(feed: DataFrame) -> DataFrame:
    """seq, key, text: the normalised value (null stays null)."""
    return feed.select("seq", "key", normalize(F.col("value")).alias("text"))


def compacted(feed: DataFrame) -> DataFrame:
    """seq, key, text: trimmed, every white space character deleted, upper-cased."""
    return feed.select("seq", "key", compact(F.col("value")).alias("text"))


def rule_flags(
    feed: DataFrame, words: Sequence[str] = BLOCKED_WORDS, limit: int = MAX_LENGTH
) -> DataFrame:
    """seq, key, value, text and the four rule flags, computed on the normalised text."""
    with_text = with_column_once(
        feed.select("seq", "key", "value"),
        "text",
        F.coalesce(normalize(F.col("value")), F.lit("")),
    )
    n = F.col("text")
    return with_text.withColumns(
        {
            "blank": is_blank(n),
            "repeated_x": has_repeated_x(n),
            "blocked": has_blocked_word(n, words),
            "too_long": is_too_long(n, limit),
        }
    )


def flag_columns(flags: DataFrame) -> DataFrame:
    """The published flag table: seq, key, text, blank, repeated_x, blocked, too_long."""
    return flags.select("seq", "key", "text", "blank", "repeated_x", "blocked", "too_long")


def coded_route(flags: DataFrame) -> Column:
    """Route as coded: dead letter on a broken rule, dropped when blank, else clean."""
    broken = F.col("repeated_x") | F.col("blocked") | F.col("too_long")
    return F.when(broken, F.lit(DEAD_LETTER)).when(~F.col("blank"), F.lit(CLEAN)).otherwise(
        F.lit(DROPPED)
    )


def lossless_route(flags: DataFrame) -> Column:
    """Route as specified: dead letter when blank, blocked or too long, else clean."""
    invalid = F.col("blank") | F.col("blocked") | F.col("too_long")
    return F.when(invalid, F.lit(DEAD_LETTER)).otherwise(F.lit(CLEAN))


def moderate(flags: DataFrame) -> DataFrame:
    """Routed records as coded: seq, key, route, text; blank records get no row."""
    routed = flags.select("seq", "key", coded_route(flags).alias("route"), "text")
    return routed.filter(F.col("route") != F.lit(DROPPED))


def moderate_lossless(flags: DataFrame) -> DataFrame:
    """Routed records as specified: dead letters carry the original value unchanged."""
    route = lossless_route(flags)
    text = F.when(route == F.lit(DEAD_LETTER), F.col("value")).otherwise(F.col("text"))
    return flags.select("seq", "key", route.alias("route"), text.alias("text"))


def clean(flags: DataFrame) -> DataFrame:
    """Records breaking no rule, as normalised text: seq, key, text."""
    ok = ~(F.col("blank") | F.col("repeated_x") | F.col("blocked") | F.col("too_long"))
    return flags.filter(ok).select("seq", "key", "text")


def dead_letters(flags: DataFrame) -> DataFrame:
    """Records breaking the repeated-X, blocklist or length rule: seq, key, text."""
    broken = F.col("repeated_x") | F.col("blocked") | F.col("too_long")
    return flags.filter(broken).select("seq", "key", "text")


def routes(flags: DataFrame) -> DataFrame:
    """seq with its coded and lossless routes, for counting."""
    return flags.select(
        "seq", coded_route(flags).alias(AS_CODED), lossless_route(flags).alias(LOSSLESS)
    )


def route_counts(routed: DataFrame) -> DataFrame:
    """Records per (mode, route); five rows, a route with no record counts 0.

    Expects one row per record.  One global aggregate counts all five routes at
    once (partial counts per task, one row each through the exchange), and
    ``stack`` turns the single row into the five (mode, route) rows.
    """
    counts = {
        (AS_CODED, CLEAN): F.col(AS_CODED) == F.lit(CLEAN),
        (AS_CODED, DEAD_LETTER): F.col(AS_CODED) == F.lit(DEAD_LETTER),
        (AS_CODED, DROPPED): F.col(AS_CODED) == F.lit(DROPPED),
        (LOSSLESS, CLEAN): F.col(LOSSLESS) == F.lit(CLEAN),
        (LOSSLESS, DEAD_LETTER): F.col(LOSSLESS) == F.lit(DEAD_LETTER),
    }
    totals = routed.agg(
        *[F.count_if(test).alias(f"{mode}__{route}") for (mode, route), test in counts.items()]
    )
    rows = ", ".join(
        f"'{mode}', '{route}', `{mode}__{route}`" for (mode, route) in counts
    )
    return totals.selectExpr(f"stack({len(counts)}, {rows}) AS (mode, route, records)").select(
        "mode", "route", F.col("records").cast("long").alias("records")
    )
