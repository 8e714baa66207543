"""Secrets found in texts.  All passwords, keys and digests here are made up."""

from __future__ import annotations

import os
import random
import re
import string

from keyfold.llm import secrets
from tests.llm.made_up import TEXTS, documents, folder_of, sha256

RANDOM_STRING = "".join(random.Random(5).choices(string.ascii_letters + string.digits, k=44))
CASES = [
    'Password = "abcdefgh1234" and passwd:short', "token=secret: abcdefghijklmnop", "ToKen:  'a/b+c=d.e-f_g'", "api_key=x api-key=" + "y" * 20,
    "AKIA" + "A1" * 7 + " AKIA" + "A1" * 6 + "A AKIAAKIA" + "B" * 12, "0123456789abcdef 0123456789abcde fedcba9876543210F", "ſecret=abcdefghijklm toKen=abcdefghijklmn",
    f"😀 key {RANDOM_STRING} here", f"password={RANDOM_STRING}", "D41D8CD98F00B204E9800998ECF8427E", "123E4567-E89B-12D3-A456-426614174000", "1234567890" * 4,
    "documentation/getting-started/installation-and-configuration", "password" * 3000, "a" * 300_000, "token" + " " * 3000,
]


def plainly(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) by the plain patterns, failing matches dropped."""
    either = "|".join(
        "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token", "api_?key")
    )
    assign = rf"""({either})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_base_kinds_match_plain_patterns(spark, tmp_path):
    mixed = random.Random(1)
    pieces = ["password", "Token", "=", ":", " ", "'", '"', "AKIA", "0a1b2c3d", "XYZ0", "api_key", "secret", "abcdefgh", "é", "\n"]
    texts = [*TEXTS, *CASES, *["".join(mixed.choices(pieces, k=60)) for _ in range(300)]]
    folder = folder_of(tmp_path / "corpus", documents=documents(spark, texts))
    found = secrets.secrets_in_documents(spark, folder).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        spans = plainly((texts[-1] if row["doc_id"] is None else texts[row["doc_id"]]) or "")
        names = [f"{secrets.BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert tuple(row)[1:4] == tuple(sum(kind == k for _, kind, _ in spans) for k in range(3))
        assert row["base_sha256"] == sha256(",".join(names))
        assert [span for span in row["spans"].split(",") if span and not span.startswith("random")] == names


def test_random_strings_are_told_from_words_and_digests(spark):
    docs = spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secrets.find_secrets(docs, rank_file)
    values = {row["doc_id"]: [s["value"] for s in row["spans"] if s["kind"] == "random"] for row in found.collect()}
    assert {k: v for k, v in values.items() if v} == {7: [RANDOM_STRING]}
    assert secrets.find_secrets(docs.limit(0), rank_file).count() == 0
