"""Finding benchmark text in documents with a positional inverted index.

Documents are indexed where they lie: every task stores, for the words of a block of
documents, the sorted positions of each word that some benchmark item uses.  A window
of ``WINDOW`` consecutive item words is then looked up from its rarest word on: the
positions of each further word, shifted by its place in the window, are intersected
with the starts left so far, and most windows end at the first list because their
rarest word is not in the block.  Starts whose words all stand within ``SLOP`` words
of their place are proximity matches; those with every word in place are exact ones.

The index is partitioned by document, so nothing is shuffled and a lost task only
rebuilds its own block.  The benchmark is sent to the tasks in blocks of at most
``BLOCK_CHARS`` characters; a larger benchmark takes several passes over the
documents, each adding to the words marked before.

Words are runs of letters and digits, A-Z in lower case, where every character
beyond ASCII counts as a letter.  Defined results: null and empty texts have no words
and no matches; items with fewer words than a window are one window, items without
words match nothing; repeated items count once per item id; an empty benchmark leaves
every document clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.blocks import blocks
from keyfold.llm.tables import read_table

WINDOW = 13
SLOP = 2
BLOCK_CHARS = 32_000_000
#: Text indexed at a time.
INDEX_BYTES = 12_000_000
#: A document is contaminated if at least this share of its words is benchmark text.
CONTAMINATED_SHARE = 1 / 20

WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)
RESULT = "hits binary, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"
ARROW_RESULT = pa.struct(
    [
        ("hits", pa.binary()),
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("near_items", pa.list_(pa.string())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def queries_of(items: list[tuple[str | None, bytes | None]]) -> tuple[dict, np.ndarray, list[set]]:
    """Word numbers, windows as rows of word numbers padded with -1, and the item ids of each window."""
    words: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        ids = tuple(words.setdefault(word, len(words)) for word in words_of(text))
        for start in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
            windows.setdefault(ids[start : start + WINDOW], set()).add(item_id)
    table = np.full((len(windows), WINDOW), -1, np.int32)
    for row, window in enumerate(windows):
        table[row, : len(window)] = window
    return words, table, list(windows.values())


def starts_within(window: np.ndarray, order: np.ndarray, postings: Callable, slop: int) -> np.ndarray:
    """Starts at which every word of a window stands within ``slop`` words of its place."""
    starts = postings(window[order[0]]) - order[0]
    for place in order[1:]:
        if not len(starts):
            break
        found = postings(window[place])
        nearest = np.searchsorted(found, starts + place - slop)
        inside = nearest < len(found)
        starts = starts[inside]
        starts = starts[found[nearest[inside]] <= starts + place + slop]
    return starts


def search(windows: np.ndarray, n_words: int, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(window, proximity starts, exact starts) for every window found in a sequence of word numbers."""
    known = np.flatnonzero(ids >= 0)
    by_word = known[np.argsort(ids[known], kind="stable")]
    sizes = np.bincount(ids[known], minlength=n_words)
    ends = np.cumsum(sizes)

    def postings(word: int) -> np.ndarray:
        return by_word[ends[word] - sizes[word] : ends[word]]

    used = windows >= 0
    never = np.iinfo(np.int64).max
    frequency = np.where(used, sizes[windows], never)
    for row in np.flatnonzero(frequency.min(axis=1, initial=never) > 0):
        order = np.argsort(frequency[row], kind="stable")[: used[row].sum()]
        near = starts_within(windows[row], order, postings, SLOP)
        if len(near):
            yield row, near, starts_within(windows[row], order, postings, 0)


def mark_block(queries: tuple, texts: list[bytes | None], earlier: list[dict | None]) -> list[dict]:
    """The result of each document of a block; ``earlier`` has what previous passes found."""
    numbers, windows, items = queries
    gap = np.full(WINDOW + SLOP, -1, np.int32)
    number = numbers.get
    parts, first, sizes, at = [gap], [], [], len(gap)
    for text in texts:
        words = words_of(text)
        parts += [np.fromiter((number(word, -1) for word in words), np.int32, len(words)), gap]
        first.append(at)
        sizes.append(len(words))
        at += len(words) + len(gap)
    first = np.array(first, np.int64)
    change = np.zeros(at + 1, np.int32)
    exact_items = [set() for _ in texts]
    near_items = [set() for _ in texts]
    for row, near, exact in search(windows, len(numbers), np.concatenate(parts)):
        length = int((windows[row] >= 0).sum())
        np.add.at(change, exact, 1)
        np.add.at(change, exact + length, -1)
        for starts, found in ((near, near_items), (exact, exact_items)):
            for doc in np.unique(np.searchsorted(first, np.maximum(starts, first[0]), side="right") - 1):
                found[doc] |= items[row]
    covered = np.cumsum(change) > 0
    results = []
    for doc, (start, size) in enumerate(zip(first, sizes)):
        hits, before = covered[start : start + size], earlier[doc]
        if before:
            hits = hits | np.unpackbits(np.frombuffer(before["hits"], np.uint8), count=size).astype(bool)
            exact_items[doc] |= set(before["items"])
            near_items[doc] |= set(before["near_items"])
        results.append(
            {
                "hits": np.packbits(hits).tobytes(),
                "n_words": size,
                "n_hit": int(hits.sum()),
                "items": sorted(x for x in exact_items[doc] if x is not None),
                "near_items": sorted(x for x in near_items[doc] - exact_items[doc] if x is not None),
            }
        )
    return results


def marker(spark: SparkSession, items: list) -> Callable[[Column, Column], Column]:
    """A column function that marks the words of a text that ``items`` hold."""
    shared = spark.sparkContext.broadcast(queries_of(items))

    @F.arrow_udf(RESULT)
    def mark(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        texts, earlier = texts.to_pylist(), earlier.to_pylist()
        found = [x for part in blocks(texts, INDEX_BYTES) for x in mark_block(shared.value, texts[part], earlier[part])]
        return pa.array(found, ARROW_RESULT)

    return mark


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` as struct column ``row``, and ``found`` with its benchmark words and items."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    out = docs.select(row.alias("row"), F.lit(None).cast(f"struct<{struct_fields()}>").alias("found"))
    for k in range(passes):
        mark = marker(spark, [tuple(x) for x in items.filter(part == k).collect()])
        out = out.select("row", mark(F.col("row.text").cast("binary"), "found").alias("found"))
    return out


def struct_fields() -> str:
    return ",".join(":".join(field.split()) for field in RESULT.split(", "))


def contaminated(found: str = "found") -> Column:
    """Whether a document holds enough benchmark text to leave the training data."""
    share = F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words") * CONTAMINATED_SHARE
    return (F.col(f"{found}.n_hit") > 0) & share


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all columns stay as they are."""
    return benchmark_overlap(docs, benchmark).filter(~contaminated()).select("row.*")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("found.near_items").cast("long").alias("n_near_items"),
    )
