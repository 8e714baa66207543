"""Rearranged texts against a plain version, and the way back to the original."""

from __future__ import annotations

import re

from keyfold.llm import fill_in_middle
from tests.llm.made_up import TEXTS, documents, folder_of, sha256

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKED = ["a <P> b", "<M>", "angles < P> <", "<S<P <M S>"]


def plainly(doc_id: int | None, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}")
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, last = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_is_rearranged_as_described(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 3000)
    texts = [*TEXTS, *MARKED] * 8
    folder = folder_of(tmp_path / "corpus", documents=documents(spark, texts).coalesce(2))
    found = [tuple(row) for row in fill_in_middle.fill_in_middle_digests(spark, folder).collect()]
    expected = []
    for doc_id, text in [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-1])]:
        *sizes, output = plainly(doc_id, text or "")
        expected.append((doc_id, *sizes, sha256(output), sha256(text or "")))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {row[2] for row in found} == {"plain", "spm", "psm"}


def test_shares_and_empty_table(spark):
    docs = documents(spark)
    forms = {row["form"] for row in fill_in_middle.fill_in_middle(docs.filter("length(text) > 0"), 100, 0).collect()}
    assert forms == {"psm"}
    assert fill_in_middle.fill_in_middle(docs, rearranged_share=0).filter("form <> 'plain'").count() == 0
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
