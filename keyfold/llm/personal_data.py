"""Finding personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Kinds and their validators:

====================  ====================================================================
``email``             the pattern alone
``ip``                four numbers of at most 255
``card``              12 to 19 digits that pass the Luhn check
``phone``             a leading ``+`` and 9 to 15 digits
``iban``              as long as its country's accounts are, and passing the mod-97 check
``local_phone``       three groups of digits without a ``+``; only context confirms these
====================  ====================================================================

Every span gets a score: a start value for its kind plus ``CONTEXT_GAIN`` if one of
the kind's context words stands in the ``CONTEXT_CHARS`` before it.  The first four kinds are reported
whenever their validator agrees; the last two need ``MIN_SCORE`` as well.

Everything is a DataFrame expression.  The patterns are possessive and start only at
the beginning of a run of their characters or look at few characters from each start, and
positions are worked out in groups of ``GROUP`` matches.  So time grows with the text's length
whatever it holds, and no match recurses deeply.

Defined results: a null or empty text has no spans, repeated rows are judged alike,
an empty table gives an empty result, and other columns are not looked at.  Spans of
different kinds may overlap; spans of one kind never do.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.spans import span_report
from keyfold.llm.tables import read_table

CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.6
#: Matches whose positions are worked out together; an array that grows by one element at a time is copied each time.
GROUP = 200

#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, countries in IBAN_COUNTRIES.items()
)


class Kind(NamedTuple):
    name: str
    pattern: str
    score: float
    context: str
    always: bool


KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, r"e-?mail|contact|write", True,
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6, r"\bip\b|address|host|server", True,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.7, r"card|visa|credit|pay", True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7, r"phone|call|tel|mobile|fax", True,
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        0.6, r"iban|account|bank|transfer", False,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9-])",
        0.4, r"phone|call|tel|mobile|fax", False,
    ),
]
BASE_KINDS = [kind.name for kind in KINDS if kind.always]


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        numbers, lambda n, i: F.when(i % 2 == 0, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0))) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN without spaces passes the mod-97 check."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        value = F.ascii(char)
        return F.when(value >= 65, (rest * 100 + value - 55) % 97).when(
            value >= 48, (rest * 10 + value - 48) % 97
        ).otherwise(rest)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def confirmed(kind: str, value: Column) -> Column:
    """The validator of a kind, applied to a matched string."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(small, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value worked out once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def spans_of(kind: Kind, order: int, text: Column, found: Column) -> Column:
    """The confirmed spans of one kind as structs, from the strings its pattern found.

    Cutting the text at the matches gives the pieces between them; adding up the
    lengths of pieces and matches gives the positions in one walk over the text, which also
    carries along the last characters before each match.
    """

    def ending(part: Column) -> Column:
        return F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS)

    pieces = F.split(text, kind.pattern, -1)
    around = F.transform(
        F.arrays_zip(found.alias("value"), F.slice(pieces, F.lit(1), F.size(found)).alias("piece")),
        lambda x: F.struct(
            x["value"].alias("value"),
            F.length(x["piece"]).alias("gap"),
            F.length(x["value"]).alias("size"),
            ending(x["piece"]).alias("piece_end"),
            ending(x["value"]).alias("value_end"),
        ),
    )
    none = F.array().cast("array<struct<at:int,before:string>>")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("passed"), F.array().cast("array<array<struct<at:int,before:string>>>").alias("starts"))

    def step(acc: Column, x: Column) -> Column:
        here = F.struct((acc["at"] + x["gap"]).alias("at"), ending(F.concat(acc["passed"], x["piece_end"])).alias("before"))
        return F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            ending(F.concat(acc["passed"], x["piece_end"], x["value_end"])).alias("passed"),
            F.concat(acc["starts"], F.array(here)).alias("starts"),
        )

    def add_group(acc: Column, group: Column) -> Column:
        walked = F.aggregate(group, F.struct(acc["at"].alias("at"), acc["passed"].alias("passed"), none.alias("starts")), step)
        return let(
            walked, lambda w: F.struct(w["at"].alias("at"), w["passed"].alias("passed"), F.concat(acc["starts"], F.array(w["starts"])).alias("starts"))
        )

    def groups(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(GROUP))
        return F.transform(firsts, lambda first: F.slice(matches, first, GROUP))

    starts = F.flatten(F.aggregate(let(around, groups), start, add_group, lambda acc: acc["starts"]))
    spans = F.zip_with(
        around,
        starts,
        lambda x, start: F.struct(
            start["at"].alias("start"),
            F.lit(order).alias("kind_order"),
            (start["at"] + x["size"]).alias("end"),
            F.lit(kind.name).alias("kind"),
            x["value"].alias("value"),
            (
                F.lit(kind.score) + F.when(F.lower(start["before"]).rlike(kind.context), CONTEXT_GAIN).otherwise(0.0)
            ).alias("score"),
        ),
    )
    return F.filter(
        spans, lambda x: confirmed(kind.name, x["value"]) & (F.lit(kind.always) | (x["score"] >= MIN_SCORE))
    )


SPAN_TYPE = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string,score:double>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and ``spans``, ordered by start and then by kind.

    A span has start and end (code points, end exclusive), kind, value and score.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias(kind.name) for kind in KINDS]
    # The explode of a one-element array keeps the matches from being computed once per use.
    matches = docs.select("doc_id", text.alias("text"), F.explode(F.array(F.struct(*found))).alias("found"))
    none = F.array().cast(SPAN_TYPE)
    spans = [
        F.when(F.size(f"found.{kind.name}") > 0, spans_of(kind, i, F.col("text"), F.col(f"found.{kind.name}")).cast(SPAN_TYPE)).otherwise(none)
        for i, kind in enumerate(KINDS)
    ]
    return matches.select("doc_id", F.explode(F.array(F.array_sort(F.concat(*spans)))).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *span_report(BASE_KINDS))
