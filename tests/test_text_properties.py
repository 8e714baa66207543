"""Property tests: the Spark text rules against a plain-Python model of them.

Random messages are drawn from an alphabet of letters, the six white space
characters, other blanks and controls, line terminators, and characters whose
upper case is longer than themselves.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.operators import text as T
from tests.helpers import feed

ALPHABET = list("abxXsSpmhck! #") + list(" \t\n\x0b\x0c\r") + [
    "\x00", "\x01", "\u00a0", "\u0085", "\u2028", "\u2029", "ß", "ﬁ", "ŉ", "é", "\U0001F600",
]


def model_normalize(v: str | None) -> str:
    if v is None:
        return ""
    collapsed = re.sub(r"[ \t\n\x0b\x0c\r]+", " ", v)
    return collapsed.strip("".join(chr(i) for i in range(0x21))).upper()


def model_flags(n: str) -> tuple[bool, bool, bool, bool]:
    blank = n == ""
    repeated_x = "XX" in n and not re.search("[\u0085\u2028\u2029]", n)
    blocked = any(p in ("HACK", "SPAM", "XXX") for p in n.split(" "))
    too_long = len(n.encode("utf-16-le")) // 2 > 100
    return blank, repeated_x, blocked, too_long


messages = st.lists(
    st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=120)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=messages)
def test_rules_match_the_model(spark, values):
    rows = {r["seq"]: r for r in T.rule_flags(feed(spark, values)).collect()}
    for seq, v in enumerate(values, start=1):
        n = model_normalize(v)
        r = rows[seq]
        assert r["text"] == n
        assert (r["blank"], r["repeated_x"], r["blocked"], r["too_long"]) == model_flags(n)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=messages)
def test_routes_partition_the_records(spark, values):
    flags = T.rule_flags(feed(spark, values))
    coded = {r["seq"]: r["route"] for r in T.moderate(flags).collect()}
    lossless = {r["seq"]: (r["route"], r["text"]) for r in T.moderate_lossless(flags).collect()}
    assert set(lossless) == set(range(1, len(values) + 1))
    for seq, v in enumerate(values, start=1):
        n = model_normalize(v)
        blank, _, blocked, too_long = model_flags(n)
        if blank:
            assert seq not in coded
            assert lossless[seq] == ("dead_letter", v)
        if lossless[seq][0] == "dead_letter":
            assert lossless[seq][1] == v
        else:
            assert lossless[seq][1] == n and not (blank or blocked or too_long)
