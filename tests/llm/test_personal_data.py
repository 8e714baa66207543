"""Personal data against plain patterns.  All persons, numbers and addresses are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from keyfold.llm import personal_data
from tests.llm.made_up import TEXTS, documents, folder_of, sha256

KINDS = ["email", "ip", "card", "phone"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def plainly(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) by the plain patterns, failing matches dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m))


@pytest.mark.parametrize("group", [200, 2])
def test_base_kinds_match_plain_patterns(spark, tmp_path, monkeypatch, group):
    monkeypatch.setattr(personal_data, "GROUP", group)
    mixed = random.Random(2)
    pieces = ["a.b", "@", "c-d", ".", "e", " ", "1", "255", "256", "-", "+", "(", ")", "4111 1111 1111 1111", "é", "😀", "0", "9", "call", "\n"]
    texts = [*TEXTS, *["".join(mixed.choices(pieces, k=80)) for _ in range(400)]]
    folder = folder_of(tmp_path / "corpus", documents=documents(spark, texts))
    found = personal_data.personal_data(spark, folder).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        spans = plainly((texts[-1] if row["doc_id"] is None else texts[row["doc_id"]]) or "")
        names = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert tuple(row)[1:5] == tuple(sum(kind == k for _, kind, _ in spans) for k in range(4))
        assert row["base_sha256"] == sha256(",".join(names))
        assert [span for span in row["spans"].split(",") if span.split(":")[0] in KINDS] == names


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(text: str) -> float:
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        personal_data.find_personal_data(docs).write.format("noop").mode("overwrite").save()
        return time.monotonic() - start

    seconds("a@b.c")
    numbers = ",".join(str(i % 90 + 10) for i in range(400_000))
    assert seconds(numbers) < 20
    addresses = " ".join(f"u{i}@x.org" for i in range(60_000))
    assert seconds(addresses) < 60
