"""Orders, click counts and count changelogs on hand-written records."""

from __future__ import annotations

from keyfold.operators import clicks as C
from keyfold.operators import orders as O
from keyfold.operators.running import Buckets, running_totals
from tests.helpers import feed

ORDERS = ["Alice,200", "Alice,300", "Alice,200", "Bob,100", "Bob,95", "Bob,NaN", "Bob,101", "Big,10000000"]


def taxed(spark, values):
    return O.taxed_orders(O.large_orders(O.order_lines(O.classify_orders(feed(spark, values)))))


def test_labels_and_totals(spark):
    t = taxed(spark, ORDERS)
    assert [r["label"] for r in t.orderBy("seq").collect()] == [
        "Alice-220.0", "Alice-330.0", "Alice-220.0", "Bob-111.1", "Big-1.1E7"
    ]
    by_label = {r["label"]: (r["n"], r["total"], r["total_text"]) for r in O.totals(t, "label").collect()}
    assert by_label["Alice-220.0"] == (2, 440.0, "440.0")
    assert by_label["Big-1.1E7"] == (1, 1.1e7, "1.1E7")
    by_customer = {r["customer"]: (r["n"], r["total"]) for r in O.totals(t, "customer").collect()}
    assert by_customer == {"Alice": (3, 770.0), "Bob": (1, 111.1), "Big": (1, 1.1e7)}


def test_hyphenated_names_sum_the_typed_amount(spark):
    t = taxed(spark, ["Jean-Luc,200", "C-7,200"])
    got = {r["customer"]: r["total"] for r in O.totals(t, "customer").collect()}
    assert got == {"Jean-Luc": 220.0, "C-7": 220.0}


def test_reject_reasons(spark):
    values = [None, "Alice", "Alice,", "Alice,abc", "A,NaN", "A,€150", "A,1 000", "Name,12,50", "A,100.00"]
    rows = {r["seq"]: r for r in O.classify_orders(feed(spark, values)).collect()}
    assert [rows[i]["reason"] for i in range(1, 8)] == [
        "null_value", "too_few_fields", "too_few_fields", "bad_amount", "bad_amount", "bad_amount",
        "bad_amount",
    ]
    assert rows[8]["amount"] == 12.0 and rows[8]["reason"] is None
    large = O.large_orders(O.order_lines(O.classify_orders(feed(spark, values))))
    assert large.count() == 0


def test_click_counts_and_changelog(spark):
    clicks = feed(spark, ["click"] * 4 + [None, "dblclick"], keys=["u1", "u2", "u1", "u1", None, ""])
    per_user = {r["user"]: r["clicks"] for r in C.clicks_per_user(clicks).collect()}
    assert per_user == {"u1": 3, "u2": 1, None: 1, "": 1}
    assert C.clicks_total(clicks).collect()[0]["clicks"] == 6
    # Made-up changelog: u1 goes 1, 2, 3 then a stale replay of 2; u2 is deleted.
    changelog = feed(
        spark, ["1", "1", "2", "3", "2", None, " 7 ", "x"], keys=["u1", "u2", "u1", "u1", "u1", "u2", "u3", None]
    )
    latest = {r["user"]: (r["clicks"], r["seq"]) for r in C.latest_counts(changelog).collect()}
    assert latest == {"u1": (2, 5), "u3": (7, 7)}
    assert C.total_of(C.latest_counts(changelog)).collect()[0]["clicks"] == 9


def test_total_of_empty_table_is_zero(spark):
    empty = C.latest_counts(feed(spark, []))
    assert C.total_of(empty).collect()[0]["clicks"] == 0


def test_running_totals_match_brute_force_for_every_bucket_width(spark):
    import random

    rnd = random.Random(7)
    # Made-up events: a hot key, a null key and scattered seqs with copies.
    keys = [rnd.choice(["hot", "hot", "hot", "a", "b", None]) for _ in range(300)]
    seqs = rnd.sample(range(10_000), 300)
    values = [f"{rnd.randint(-50, 500) / 4}" for _ in range(300)]
    rows = list(zip(seqs, keys, values)) + [(seqs[0], keys[0], values[0])] * 3
    df = feed(spark, [r[2] for r in rows], keys=[r[1] for r in rows], seqs=[r[0] for r in rows])
    typed = df.selectExpr("seq", "key", "cast(value as double) as v")
    want = {}
    totals = {}
    for s, k, v in sorted(set(rows)):
        n, t = totals.get(k, (0, 0.0))
        totals[k] = (n + 1, t + float(v))
        want[s] = totals[k]
    for width, rows_per_bucket in ((1, 10), (37, 10), (500, 60), (20_000, 10), (37, 1000)):
        got = running_totals(
            typed, ["key"], Buckets(width, rows_per_bucket), sums={"total": "v"}
        )
        result = {
            r["seq"]: (r["n"], r["t"])
            for r in got.select("seq", "n", got["total"].alias("t")).collect()
        }
        assert result.keys() == want.keys()
        for s, (n, t) in want.items():
            assert result[s][0] == n
            assert abs(result[s][1] - t) < 1e-9


def test_order_fail_mode_raises_on_a_bad_record(spark):
    import pytest
    from pyspark.errors import PySparkException

    classified = O.classify_orders(feed(spark, ["Alice,200", "Bob,abc"]))
    with pytest.raises(PySparkException):
        O.large_orders(O.order_lines_or_fail(classified)).collect()
    ok = O.classify_orders(feed(spark, ["Alice,200", "Bob,50"]))
    assert O.large_orders(O.order_lines_or_fail(ok)).count() == 1
