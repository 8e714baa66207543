"""Scores of an n-gram model against plain counting, and its trie against a dictionary."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import elias_fano, language_model
from tests.llm.made_up import TEXTS, documents, folder_of


def tokens_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


class PlainModel:
    def __init__(self, texts):
        self.tokens = [tokens_of(text) for text in texts]
        self.counts = Counter(token for words in self.tokens for token in words)
        self.n = sum(self.counts.values())
        self.ngrams = Counter()
        for words in self.tokens:
            words = ["\n", *words]
            self.ngrams.update(tuple(words[i : i + n]) for n in (2, 3) for i in range(len(words) - n + 1))

    def chance(self, context, word):
        if not context:
            return (self.counts[word] + 0.1) / (self.n + 0.1 * (len(self.counts) + 1))
        seen = self.ngrams[*context] if len(context) > 1 else self.counts[context[0]]
        prior = language_model.PRIOR
        return (self.ngrams[*context, word] + prior * self.chance(context[1:], word)) / (seen + prior)

    def scores(self, text):
        words = tokens_of(text)
        before = ["\n", *words]
        score = sum(math.log10(self.chance(before[max(0, i - 1) : i + 1], word)) for i, word in enumerate(words))
        return sum(math.log10(self.chance((), word)) for word in words), score


@pytest.mark.parametrize(("block_bytes", "shard_tokens"), [(5_000_000, 1_000_000), (2000, 400)])
def test_scores_match_plain_counting(spark, tmp_path, monkeypatch, block_bytes, shard_tokens):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    docs = documents(spark).repartition(3)
    rows = docs.select("doc_id", language_model.held_out().alias("held_out"), "text").collect()
    texts = {row["doc_id"]: row["text"] for row in rows}
    model = PlainModel([row["text"] for row in rows if not row["held_out"]])
    found = language_model.lm_scoring(spark, folder_of(tmp_path / "corpus", documents=docs)).collect()
    assert sorted((row["doc_id"], row["held_out"]) for row in found if row["doc_id"] is not None) == sorted(
        (row["doc_id"], row["held_out"]) for row in rows if row["doc_id"] is not None
    )
    assert len(found) == len(rows) and any(row["held_out"] for row in found)
    for row in found:
        words = tokens_of(texts[row["doc_id"]])
        base, score = model.scores(texts[row["doc_id"]])
        known = sum(model.counts[word] > 0 for word in words)
        assert tuple(row)[2:5] == (len(words), known, model.n) and row["base_score"] == pytest.approx(base)
        # Quantising changes a count by at most half a step.
        assert abs(row["score"] - score) <= 3 * len(words) * math.log10(2) / language_model.STEPS
    for context in (["\n"], ["\n", "w1"], ["w1", "w2"], ["\n", "the"]):
        assert sum(model.chance(context, word) for word in [*model.counts, "unseen"]) == pytest.approx(1)


def test_nothing_to_learn_from_and_clashing_names(spark):
    docs = documents(spark).select("doc_id", "text", F.lit(1).alias("row"), F.lit(2).alias("training"), F.lit(3).alias("found"))
    scored = language_model.score(docs, F.lit(False))
    assert scored.filter("found.n_known = 0 AND row.row = 1 AND row.training = 2 AND row.found = 3").count() == docs.count()
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0


def test_rare_phrases_of_a_large_corpus_are_known(spark):
    filler = " ".join(f"f{i * i % 9973}" for i in range(400_000))
    rows = [(1, "seldom seen phrase"), (2, filler), (3, "phrase seldom seen")]
    scored = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3)
    found = {row["row"]["doc_id"]: row["found"] for row in scored.collect()}
    assert found[1]["score"] > found[1]["base_score"] + 10
    assert found[3]["score"] > found[3]["base_score"] + 3


def test_monotone_sequences_are_read_and_searched():
    rng = np.random.default_rng(3)
    for top in (3, 1000, 10**5, 10**7, 2**40, 2**55):
        for size in (0, 1, 3000):
            values = np.sort(rng.integers(0, top, size))
            sequence = elias_fano.EliasFano(values)
            assert (sequence.at(np.arange(size)) == values).all()
            wanted = np.concatenate([values, rng.integers(0, 2 * top, 500), [0]])
            known = set(values.tolist())
            for value, place in zip(wanted.tolist(), sequence.find(wanted).tolist()):
                assert (place < 0) if value not in known else values[place] == value


def test_trie_knows_every_count():
    rng = np.random.default_rng(4)
    codes = np.unique(rng.integers(0, 1 << language_model.CODE_BITS, 5000).astype(np.uint64))
    codes = np.unique(np.concatenate([codes, (codes[7] >> np.uint64(18) << np.uint64(18)) + np.arange(0, 600, 2, np.uint64)]))
    counts = rng.integers(1, 10**6, len(codes)).astype(np.uint64)
    trie = language_model.Trie(codes, counts)
    found = trie.look_up(codes)
    single = (codes & np.uint64(1)) == 1
    assert (found[single] == counts[single]).all()
    assert np.allclose(np.exp2((found[~single] - 1.0) / language_model.STEPS), counts[~single].astype(float), rtol=2e-3)
    others = np.setdiff1d(codes + np.uint64(2), codes)
    assert not trie.look_up(others).any()
