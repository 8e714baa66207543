"""Mining phrases whose words stand together more often than their own frequencies explain.

A phrase has two to ``LONGEST`` words of one piece of text, the part between two punctuation
marks or line ends.  A phrase seen ``a`` times is cut in two; if the parts are seen ``l``
and ``r`` times, a*a / (l*r) says how much the parts belong together, and the weakest cut is
the phrase's score.  Phrases that mostly occur inside one longer phrase are dropped.

Frequent phrases are found by partitioning the corpus into ``SHARDS`` shards:

1. Each shard is mined completely, with a support lowered in proportion to its share of the
   words.  A phrase that is frequent in the corpus is frequent in at least one shard.
2. The phrases found in any shard are the candidates.
3. All shards count the candidates exactly, word by word, and those below the support go.

A shard is far larger than a machine, so it is mined in blocks of documents.  A block sends
the hashes of its phrases, sorted and compressed, to tasks that each own a range of hashes.
Such a task adds them up per shard and answers with one bit for each phrase.  Phrases whose
hashes clash only make a candidate too many; the exact count tells them apart.  An empty
range is not sent, so there are never more messages than distinct phrases in the blocks.

Everything is counted per language.  Defined results: texts are lower-cased (A-Z); a null text is
empty and a null language is ``und``; repeated rows count as often as they occur; equal
scores are ordered by count and then by phrase; an empty table gives an empty result; other
columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.packed_integers import from_planes, from_steps, to_planes, to_steps
from keyfold.llm.tables import keep, read_table
from keyfold.llm.word_hashes import WordHashes, run_hashes

LONGEST = 3
SUPPORT = 10
SHARDS = 3
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED_SHARE = 50
BEST = 2000
#: Parts that make up more than one in this many words are looked up without a shuffle.
COMMON_PARTS = 100_000
BLOCK_BYTES = 4_000_000
#: Words of the corpus for each range of hashes.
RANGE_WORDS = 1_000_000
UNKNOWN_LANGUAGE = "und"

#: Stands between pieces of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LINES = bytes(10 if b in PIECE_ENDS else b for b in range(256))

BLOCKS = "block bigint, shard int, words bigint, parts array<struct<lang:string,words:bigint,text:binary,size:bigint>>"
ARROW_PARTS = pa.list_(
    pa.struct([("lang", pa.string()), ("words", pa.int64()), ("text", pa.binary()), ("size", pa.int64())])
)
QUESTIONS = "hash_range int, block bigint, shard int, codes binary, n binary"
ANSWERS = "block bigint, hash_range int, size bigint, candidates binary"
COUNTS = "lang string, size int, phrase string, a bigint"


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (row, lang, text) in blocks, each with one text per language."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def block(number: int) -> pa.RecordBatch:
        parts = []
        for lang, texts in held.items():
            text = (b" " + BREAK + b" ").join(texts)
            words = sum(word != BREAK for word in text.split())
            parts.append({"lang": lang, "words": words, "text": pa.compress(text, "zstd", asbytes=True), "size": len(text)})
        columns = {
            "block": pa.array([number], pa.int64()),
            "shard": pa.array([xxhash.xxh32_intdigest(str(number)) % SHARDS], pa.int32()),
            "words": pa.array([sum(part["words"] for part in parts)], pa.int64()),
            "parts": pa.array([parts], ARROW_PARTS),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    last = None
    for batch in batches:
        for number, lang, text in zip(batch["row"], batch["lang"], batch["text"]):
            last, text = number.as_py(), text.as_py()
            held.setdefault(lang.as_py(), []).append(text.lower().translate(LINES).replace(b"\n", b" " + BREAK + b" "))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block(last)
                held, size = {}, 0
    if held:
        yield block(last)


def codes_of(parts: list[dict]) -> list[tuple[str, list[bytes], list[tuple[np.ndarray, np.ndarray]]]]:
    """Per text of a block: language, words, and for each length the first places and 64-bit codes of its phrases."""
    hashes_of, result = WordHashes(), []
    for part in parts:
        words = pa.decompress(part["text"], part["size"], "zstd", asbytes=True).split()
        hashes = hashes_of.of_words(words)
        breaks = np.concatenate([[0], np.cumsum(hashes == hashes_of[BREAK])])
        own = np.uint64(xxhash.xxh64_intdigest(part["lang"]))
        found = []
        for size in range(1, LONGEST + 1):
            whole = np.flatnonzero(breaks[size:] == breaks[: max(0, len(breaks) - size)])
            found.append((whole, run_hashes(hashes, size)[whole] ^ own))
        result.append((part["lang"], words, found))
    return result


class WordNumbers(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def count_phrases(numbers: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct run of ``size`` words that starts at one of ``places``, and its count there."""
    words = int(numbers.max(initial=0)) + 1
    keys = numbers[places]
    for offset in range(1, size):
        if words ** (offset + 1) >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * words + numbers[places + offset]
    _, first, n = np.unique(keys, return_index=True, return_counts=True)
    return places[first], n


def ask(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from blocks to the codes of their phrases, one row for each range of codes."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shard, parts in zip(batch["block"], batch["shard"], batch["parts"]):
                found = [codes for _, _, sizes in codes_of(parts.as_py()) for _, codes in sizes]
                codes, n = np.unique(np.concatenate(found), return_counts=True)
                cuts = np.searchsorted(codes, edges)
                split = [x for x in enumerate(zip(np.split(codes, cuts), np.split(n.astype(np.uint32), cuts))) if len(x[1][0])]
                columns = {
                    "hash_range": pa.array([i for i, _ in split], pa.int32()),
                    "block": pa.array([number.as_py()] * len(split), pa.int64()),
                    "shard": pa.array([shard.as_py()] * len(split), pa.int32()),
                    "codes": pa.array([to_steps(part) for _, (part, _) in split], pa.binary()),
                    "n": pa.array([to_planes(part) for _, (_, part) in split], pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return questions


def mine(supports: dict[int, float]) -> Callable[[pa.Table], pa.Table]:
    """A function from the codes of one range to a bit for each: frequent in at least one shard or not."""

    def answers(questions: pa.Table) -> pa.Table:
        shards = questions["shard"].to_numpy()
        asked = [from_steps(codes.as_py()) for codes in questions["codes"]]
        counts = [from_planes(n.as_py(), np.uint32) for n in questions["n"]]
        sizes = [len(part) for part in asked]
        codes, places = np.unique(np.concatenate(asked), return_inverse=True)
        places = np.split(places, np.cumsum(sizes)[:-1])
        frequent = np.zeros(len(codes), bool)
        for shard in np.unique(shards):
            total = np.zeros(len(codes), np.int64)
            for row in np.flatnonzero(shards == shard):
                total[places[row]] += counts[row]
            frequent |= total >= supports[int(shard)]
        return pa.table(
            {
                "block": questions["block"],
                "hash_range": questions["hash_range"],
                "size": pa.array(sizes, pa.int64()),
                "candidates": pa.array([np.packbits(frequent[part]).tobytes() for part in places], pa.binary()),
            }
        )

    return answers


def count(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """How often a block has each candidate phrase."""
    rows: dict[str, list] = {"lang": [], "size": [], "phrase": [], "a": []}
    if blocks.num_rows and answers.num_rows:
        answers = answers.sort_by("hash_range")
        bits = [
            np.unpackbits(np.frombuffer(found.as_py(), np.uint8), count=size.as_py()).astype(bool)
            for found, size in zip(answers["candidates"], answers["size"])
        ]
        parts = codes_of(blocks["parts"][0].as_py())
        codes = np.unique(np.concatenate([codes for _, _, sizes in parts for _, codes in sizes]))
        candidates = codes[np.concatenate(bits)]
        for lang, words, sizes in parts:
            numbers = np.fromiter(map(WordNumbers().__getitem__, words), np.int64, len(words))
            for size, (places, codes) in enumerate(sizes, 1):
                near = np.searchsorted(candidates, codes)
                wanted = candidates[np.minimum(near, len(candidates) - 1)] == codes if len(candidates) else near < 0
                first, n = count_phrases(numbers, places[wanted], size)
                phrases = [b" ".join(words[at : at + size]) for at in first]
                rows["lang"] += [lang] * len(phrases)
                rows["size"] += [size] * len(phrases)
                rows["phrase"] += phrases
                rows["a"] += n.tolist()
    types = [pa.string(), pa.int32(), pa.binary(), pa.int64()]
    columns = [pa.array(values, kind) for values, kind in zip(rows.values(), types)]
    columns[2] = columns[2].cast(pa.string())
    return pa.table(columns, list(rows))


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """All words and phrases with at least ``support`` occurrences, and the number of words, per language.

    ``docs`` has lang and text; the results are (lang, size, phrase, a) and (lang, n).
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    blocks = keep(texts.mapInArrow(gather, BLOCKS), "phrase-blocks")
    shares = {row["shard"]: row["words"] for row in blocks.groupBy("shard").agg(F.sum("words").alias("words")).collect()}
    total = sum(shares.values())
    # The small allowance keeps a rounded product from losing a phrase exactly at its support.
    supports = {shard: support * words / max(1, total) * (1 - 1e-12) for shard, words in shares.items()}
    questions = blocks.select("block", "shard", "parts").mapInArrow(ask(1 + total // RANGE_WORDS), QUESTIONS)
    answers = questions.groupBy("hash_range").applyInArrow(mine(supports), ANSWERS)
    counted = blocks.select("block", "parts").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, COUNTS)
    phrases = counted.groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= support)
    sizes = blocks.select(F.explode("parts").alias("part")).groupBy("part.lang").agg(F.sum("part.words").alias("n"))
    return keep(phrases, "frequent-phrases"), sizes


def run_of(words: Column, start: int, size: int) -> Column:
    """``size`` words from place ``start`` (from 0), joined by spaces."""
    return F.array_join(F.slice(words, start + 1, size), " ")


def with_count(cuts: DataFrame, phrases: DataFrame, common: Column, part: str, name: str) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part`` as ``name``.

    Common parts stand in very many phrases, so their counts go to every task and only rare parts are shuffled.
    """
    counts = phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name), common.alias("_common"))
    seen = cuts.join(F.broadcast(counts.filter("_common").drop("_common")), ["lang", part], "left")
    rare = seen.filter(F.col(name).isNull()).drop(name).join(counts.filter("NOT _common").drop("_common"), ["lang", part])
    return seen.filter(F.col(name).isNotNull()).unionByName(rare)


def collocations(docs: DataFrame, support: int = SUPPORT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score (in millionths)."""
    phrases, sizes = frequent_phrases(docs, support)
    words = F.split("phrase", " ")
    longer = phrases.filter("size > 1").withColumn("words", words)
    inner = [
        F.when(F.col("size") == size, F.array(*[run_of(F.col("words"), at, n) for n in range(2, size) for at in range(size - n + 1)]))
        for size in range(3, LONGEST + 1)
    ]
    around = longer.select("lang", F.explode(F.coalesce(*inner)).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    stands = F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * ABSORBED_SHARE)
    alone = longer.join(around, ["lang", "phrase"], "left").filter(stands)
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = alone.select("lang", "phrase", "a", "size", "words", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"),
    )
    total = phrases.filter("size = 1").agg(F.sum("a")).first()[0] or 0
    common = F.col("a") * COMMON_PARTS >= total
    cuts = with_count(with_count(cuts, phrases, common, "first", "l"), phrases, common, "rest", "r")
    a, l, r = [F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r")]
    scored = cuts.withColumn("part", a * a * F.lit(1_000_000).cast("decimal(38,0)")).withColumn("whole", l * r)
    scored = scored.withColumn("score", F.expr("part div whole"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of the documents table that belong together most."""
    return collocations(read_table(spark, folder, "documents"))
