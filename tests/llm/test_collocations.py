"""Mined phrases against a brute-force count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from keyfold.llm import collocations
from tests.llm.made_up import TEXTS, documents, folder_of


def plainly(rows: list[tuple], support: int, best: int) -> set[tuple]:
    seen, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = set()
    for lang, counts in seen.items():
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= support}
        absorbed = {
            part for phrase, a in frequent.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * counts[part]
        }
        rows = []
        for phrase in frequent.keys() - absorbed:
            a = counts[phrase]
            score, k = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return result


@pytest.fixture(scope="module")
def texts():
    made = random.Random(4)
    words = ["The", "of", "new", "york", "é", "x\x1fy", "times,", "a.b", "\n", "Ω", "und"]
    return [*TEXTS, "new york city " * 30, *[" ".join(made.choices(words, [9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1], k=50)) for _ in range(120)]]


@pytest.mark.parametrize(("block_bytes", "range_words", "common"), [(6_000_000, 1_000_000, 100_000), (900, 500, 3)])
def test_phrases_match_a_full_count(spark, tmp_path, monkeypatch, texts, block_bytes, range_words, common):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(collocations, "RANGE_WORDS", range_words)
    monkeypatch.setattr(collocations, "COMMON_PARTS", common)
    docs = documents(spark, texts).repartition(3)
    rows = [(row["lang"], row["text"]) for row in docs.select("lang", "text").collect()]
    folder = folder_of(tmp_path / "corpus", documents=docs)
    found = [tuple(row) for row in collocations.phrase_collocations(spark, folder).collect()]
    expected = plainly(rows, 10, 2000)
    assert len(found) == len(expected) > 50 and set(found) == expected
    few = [tuple(row) for row in collocations.collocations(docs, support=25, best=4).collect()]
    assert set(few) == plainly(rows, 25, 4)


def test_clashing_codes_only_add_candidates(spark, monkeypatch, texts):
    monkeypatch.setattr(collocations, "run_hashes", lambda hashes, size: hashes[: max(0, len(hashes) - size + 1)] % 7)
    docs = documents(spark, texts)
    rows = [(row["lang"], row["text"]) for row in docs.select("lang", "text").collect()]
    assert {tuple(row) for row in collocations.collocations(docs).collect()} == plainly(rows, 10, 2000)


def test_no_documents(spark):
    assert collocations.collocations(documents(spark).limit(0)).count() == 0
    assert collocations.collocations(documents(spark, [None, "", "..."])).count() == 0
