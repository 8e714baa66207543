"""Text normalisation and the moderation rules on hand-written messages."""

from __future__ import annotations

import pytest

from keyfold.operators import text as T
from tests.helpers import feed

# Made-up messages: each row is (input, normalised, coded route, lossless route).
CASES = [
    ("  hello   world  ", "HELLO WORLD", "clean", "clean"),
    ("a\t\nb", "A B", "clean", "clean"),
    ("", "", None, "dead_letter"),
    ("   ", "", None, "dead_letter"),
    (None, "", None, "dead_letter"),
    ("this is spam", "THIS IS SPAM", "dead_letter", "dead_letter"),
    ("Hack", "HACK", "dead_letter", "dead_letter"),
    ("hacker", "HACKER", "clean", "clean"),
    ("spam!", "SPAM!", "clean", "clean"),
    ("#hack (spam)", "#HACK (SPAM)", "clean", "clean"),
    ("xxx", "XXX", "dead_letter", "dead_letter"),
    ("exxon", "EXXON", "dead_letter", "clean"),
    ("taxxi", "TAXXI", "dead_letter", "clean"),
    ("x x", "X X", "clean", "clean"),
    ("xx a", "XX A", "clean", "clean"),
    ("xx\u0085a", "XX\u0085A", "clean", "clean"),
    ("\u0001a\u0001", "A", "clean", "clean"),
    (" ", " ", "clean", "clean"),
    ("a\u000bb\u000cc\rd", "A B C D", "clean", "clean"),
    ("a" * 100, "A" * 100, "clean", "clean"),
    ("a" * 101, "A" * 101, "dead_letter", "dead_letter"),
    ("ß" * 51, "S" * 102, "dead_letter", "dead_letter"),
    ("ß" * 50, "S" * 100, "clean", "clean"),
    ("\U0001F600" * 51, "\U0001F600" * 51, "dead_letter", "dead_letter"),
    ("\U0001F600" * 50, "\U0001F600" * 50, "clean", "clean"),
    ("ﬁx ŉ", "FIX ʼN", "clean", "clean"),
]


@pytest.fixture(scope="module")
def flags(spark):
    values = [c[0] for c in CASES]
    return {r["seq"]: r for r in T.rule_flags(feed(spark, values)).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_normalised_text_and_routes(spark, flags, i):
    value, normal, coded, lossless = CASES[i]
    seq = i + 1
    assert flags[seq]["text"] == normal
    df = feed(spark, [value], seqs=[seq])
    coded_rows = T.moderate(T.rule_flags(df)).collect()
    assert (coded_rows[0]["route"] if coded_rows else None) == coded
    (row,) = T.moderate_lossless(T.rule_flags(df)).collect()
    assert row["route"] == lossless
    if lossless == "dead_letter":
        assert row["text"] == value
    else:
        assert row["text"] == normal


def test_normalize_keeps_null_and_is_idempotent(spark):
    df = feed(spark, [None, " a  b ", "x  y"])
    once = {r["seq"]: r["text"] for r in T.normalized(df).collect()}
    assert once[1] is None
    again = feed(spark, [once[2], once[3]], seqs=[2, 3])
    assert {r["seq"]: r["text"] for r in T.normalized(again).collect()} == {2: once[2], 3: once[3]}


def test_compact_deletes_whitespace_only(spark):
    df = feed(spark, ["  a b\tc d\u0001e  ", None, "   "])
    got = {r["seq"]: r["text"] for r in T.compacted(df).collect()}
    assert got == {1: "ABC D\u0001E", 2: None, 3: ""}


def test_uppercase_full_mapping_keeps_blanks(spark):
    df = feed(spark, ["straße ﬁ ŉ", "  \t", None])
    got = {r["seq"]: r["value"] for r in T.uppercase(df).collect()}
    assert got == {1: "STRASSE FI ʼN", 2: "  \t", 3: None}


def test_route_counts_have_five_rows_with_zeros(spark):
    counts = T.route_counts(T.routes(T.rule_flags(feed(spark, ["hello"]))))
    got = {(r["mode"], r["route"]): r["records"] for r in counts.collect()}
    assert got == {
        ("as_coded", "clean"): 1,
        ("as_coded", "dead_letter"): 0,
        ("as_coded", "dropped"): 0,
        ("lossless", "clean"): 1,
        ("lossless", "dead_letter"): 0,
    }
