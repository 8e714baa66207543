"""Operators on small documents made up for these tests, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyfold.llm import decontamination, exact_dedup, language_id, packing, personal_data
from keyfold.llm import quality, simhash_dedup, substring_dedup, url_reputation
from keyfold.llm.bin_completion import pack

SCHEMA = "doc_id long, text string, lang string, source string, score double"
PASSAGE = " ".join(f"w{i}" for i in range(40))
TEXTS = [
    None, "", "   \n\t", "one", "one two", "The cat sat on the mat and looked at the dog", PASSAGE, PASSAGE,
    f"before {PASSAGE} after", " ".join(f"w{i}" for i in range(5, 17)), "und " * 60, "x" * 5000,
    " ".join(f"v{i % 700}" for i in range(6000)), "ÉTÉ à la plage 😀 １２", PASSAGE.upper(),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["en", "fr", None][i % 3], "s", 0.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)  # one row is repeated


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_copies(docs, empty):
    found = docs.count(), by_id(exact_dedup.exact_copies(docs))
    assert found[0] == len(TEXTS) + 1
    assert found[1][6]["keep_id"] == 7 and found[1][6]["group_size"] == 3 and not found[1][6]["kept"]
    assert found[1][0]["keep_id"] == 1 and found[1][2]["kept"]
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({text or "" for text in TEXTS})
    assert exact_dedup.exact_copies(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_exact_copies_compare_texts_when_digests_clash(docs):
    found = by_id(exact_dedup.exact_copies(docs, lambda text: F.length(text).cast("string")))
    assert found[6]["keep_id"] == 7 and found[6]["group_size"] == 3
    assert found[14]["keep_id"] == 14


def test_repeated_row_leaves_one_document(spark):
    docs = spark.createDataFrame([(1, "a", None, None, None)] * 3, SCHEMA)
    assert exact_dedup.drop_exact_copies(docs).count() == 1


def test_personal_data(spark, empty):
    # All persons, numbers and addresses are made up.
    texts = [
        "😀 mail a.b@c.de.f, x@y or _q@r.st_u@v.wx", "ip 1.2.3.4.5 and 300.1.1.1 host 010.0.0.255",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112", "call +49 (30) 1234-567 or +1 2",
        "iban DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00", "phone 555 123 4567, or 555 123 4567",
        None, "@" * 3000 + "a." * 3000, "a@" + "b." * 20000 + "c",
        "iban DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "account DE89 3704 0044 0532 0130 00 EUR 50",
        "phone 555 123 4567" + " " * 40 + "555 123 4567",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: [(s["kind"], texts[k][s["start"] : s["end"]]) for s in row["spans"]] for k, row in by_id(personal_data.find_personal_data(docs)).items()}
    assert found[0] == [("email", "a.b@c.de.f"), ("email", "_q@r.st"), ("email", "_u@v.wx")]
    assert found[1] == [("ip", "1.2.3.4"), ("ip", "010.0.0.255")]
    assert found[2] == [("card", "4111 1111 1111 1111")]
    assert found[3] == [("phone", "+49 (30) 1234-567")]
    assert [x for x in found[4] if x[0] == "iban"] == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found[5] == [("local_phone", "555 123 4567")] * 2 and found[11] == [("local_phone", "555 123 4567")]
    for k in (9, 10):
        assert [x for x in found[k] if x[0] == "iban"] == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found[6] == found[7] == [] and found[8] == [("email", texts[8])]
    assert personal_data.find_personal_data(empty).count() == 0


def test_url_rules_and_reputation(spark):
    pages = [
        (1, "HTTP://A.Example.ORG/es/1?q"), (2, "x://example.org/en/12#a"), (3, "x://b.org"), (4, None), (5, "no"),
        (6, "x://notexample.org/es/"), (7, "x://s.com/de/1"),
        *[(100 + i, f"x://bad.com/de/{i}") for i in range(60)], *[(200 + i, f"x://good{i}.com/fr/") for i in range(60)],
        (8, "x://bad.com/other"), (9, "x://good1.com/other"), (9, "x://good1.com/other"),
        (10, "http://b.com?u=http://x.com/de/"), (11, "http://b.com#http://x.com/de/"),
    ]
    found = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), url_reputation.RULES)
    rows = {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in found.collect()}
    assert found.count() == len(pages)
    assert rows[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[2][2:] == ("example.org/en/1", "block") and rows[3] == ("b.org", "", None, "allow")
    assert rows[4] == rows[5] == ("", "", None, "allow") and rows[6][2:] == ("org/", "allow")
    assert rows[10] == rows[11] == ("b.com", "", None, "allow")
    assert rows[8][2:] == (None, "block") and rows[9][2:] == (None, "allow")


def test_hosts_under_two_label_suffixes_and_ports(spark):
    pages = [(i, f"x://bad.co.com/de/{i}") for i in range(60)] + [(100 + i, f"x://good{i}.com/fr/") for i in range(60)]
    pages += [(1000, "x://good.co.com/"), (1001, "x://user@bad.co.com:8080/"), (1002, "x://shop.bad.co.com/")]
    found = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), {"com/fr/": "allow", "com/de/": "block"})
    rows = {row["page_id"]: (row["host"], row["verdict"], row["block_rate"]) for row in found.collect()}
    assert rows[1001][:2] == ("user@bad.co.com:8080", "block") and rows[1001][2] == rows[0][2]
    assert rows[1000][2] < rows[1002][2]
    sites = spark.createDataFrame([(x, "allow") for x in ("a.b.co.uk", "b.co.uk", "co.uk", "x.y.com", "com", "")], "site string, verdict string")
    assert url_reputation.host_reputation(sites).count() == 6


def test_pairs_of_yes_no_features():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2, (3000, 4)).astype(float)
    target = (values[:, 1] != values[:, 2]).astype(float)
    model = quality.fit(values[:2000], target[:2000])
    assert ((quality.predict(model, values[2000:]) >= 0.5) == target[2000:]).mean() > 0.98


def test_near_copies_match_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(0)
    prints = {0, -1, *rng.integers(-(2**63), 2**63, 200).tolist()}
    for value in list(prints)[:60]:
        for _ in range(4):
            value ^= int(np.left_shift(np.int64(1), rng.integers(0, 64)))
            prints.add(value)
    prints = sorted(prints)
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= simhash_dedup.RADIUS and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {row["node"]: row["root"] for row in simhash_dedup.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == root
    groups = by_id(simhash_dedup.near_copies(docs))
    assert groups[0]["component_id"] == groups[2]["component_id"] == 0 and groups[14]["component_id"] == 6
    words = lower(TEXTS[5]).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert groups[5]["print"] & (2**64 - 1) == bits
    assert simhash_dedup.drop_near_copies(docs).columns == docs.columns
    assert simhash_dedup.near_copies(empty).count() == 0


def test_repeated_passages(docs, empty):
    seen, size = {}, substring_dedup.WINDOW
    found = by_id(substring_dedup.remove_repeats(docs))
    for doc_id, text in enumerate(TEXTS):
        words = split(text)
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), doc_id) < doc_id:
                gone[i : i + size] = [True] * size
        kept = " ".join(word for word, out in zip(words, gone) if not out)
        assert tuple(found[doc_id])[1:] == (len(words), sum(gone), kept)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_benchmark_overlap(spark, docs, empty):
    items = [(1, PASSAGE.upper()), (2, "cat, sat!"), (3, None), (4, "..."), (2, "cat sat"), (5, "v1 zz v3 v4 v5 v6 v7")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    found = {row["row"]["doc_id"]: row["found"] for row in decontamination.benchmark_overlap(docs, benchmark).collect()}
    for doc_id, text in enumerate(TEXTS):
        words, hits, ids = words_of(text), set(), set()
        for i in range(len(words)):
            for size in {len(w) for w in windows}:
                if i + size <= len(words) and (window := tuple(words[i : i + size])) in windows:
                    hits |= set(range(i, i + size))
                    ids |= windows[window]
        assert (found[doc_id]["n_words"], found[doc_id]["n_hit"], found[doc_id]["items"]) == (len(words), len(hits), sorted(ids))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {0, 9, 12} <= {row["doc_id"] for row in kept.collect()}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0


def test_benchmark_in_several_passes(docs, spark, monkeypatch):
    benchmark = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(30)], "item_id long, text string")
    hits = lambda: {r["row"]["doc_id"]: (r["found"]["n_hit"], r["found"]["items"]) for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    once = hits()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 60)
    assert hits() == once


def test_packing(docs, empty, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*TEXTS, "one<|endoftext|>Two <|startoftext|>\n it's", "<|endoftext|>", "<|ENDOFTEXT|> é<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        pieces = packing.document_pieces(docs, file.read()).collect()
    assert [np.frombuffer(p["ids"], "<u4").tolist() for p in pieces if p["doc_id"] == len(TEXTS) + 1] == [[49407, 0]]
    for doc_id, text in enumerate(texts):
        own = {p["piece"]: np.frombuffer(p["ids"], "<u4").tolist() for p in pieces if p["doc_id"] == doc_id}
        assert sum((own[i] for i in sorted(own)), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences, packed = {}, {}
    for row in packing.packed_documents(docs, path).collect():
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        packed[row["doc_id"], row["piece"]] = bytes(row["ids"])
    assert packed == {(p["doc_id"], p["piece"]): bytes(p["ids"]) for p in pieces}
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS
    assert packing.packed_documents(empty, path).count() == 0


def test_bin_completion_beats_first_choice():
    counts = {6: 1, 5: 2, 4: 1, 3: 2, 2: 2}
    solution = pack(counts, 10)
    assert sum(n for _, n in solution) == 3
    packed = Counter()
    for filling, bins in solution:
        for size in filling:
            packed[size] += bins
    assert packed == counts and pack({}, 10) == []


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE", 40)
    rows = [(None, f"text {i}", "en") for i in range(500)] + [(7, f"texte {i}", "fr") for i in range(500)]
    rows += [(8, "same", "de")] * 500
    sample = language_id.training_sample(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), {"en": 500, "fr": 500, "de": 500}
    )
    found = Counter(row["lang"] for row in sample.collect())
    assert 5 <= found["en"] <= 13 and 5 <= found["fr"] <= 13 and found["de"] <= 1


def test_classifiers_on_held_out_documents(spark, sf001, docs, empty):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    language = language_id.language_id(spark, sf001).join(known, "doc_id").filter("held_out")
    right, total = language.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.95 * total
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.quality(spark, sf001).join(labels, "doc_id").filter("held_out")
    right, total = scored.agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("quality")).first()
    assert right >= 0.9 * total
    classify = language_id.classifier(spark, language_id.train(docs))
    found = {row["doc_id"]: row["r"]["lang_pred"] for row in docs.select("doc_id", classify("text").alias("r")).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[5] in ("en", "fr")
    nothing = language_id.train(empty)
    assert docs.select(language_id.classifier(spark, nothing)("text").alias("r")).filter("r.lang_pred <> 'und'").count() == 0
    with_letters = {i for i, text in enumerate(TEXTS) if any(map(str.isalpha, text or ""))}
    kept = language_id.drop_unidentified(docs, nothing)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == with_letters
    unlabelled = quality.scorer(spark, quality.train(docs, labels.limit(0)))
    assert docs.select(unlabelled(F.col("text")).alias("s")).filter("s <> 0.5").count() == 0
