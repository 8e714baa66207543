"""Removing passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  A window that also stands in a document with a
smaller doc_id is a repeat, and every word that a repeat covers is removed.  Windows are
judged on the texts as they came, not on what is left of them.

Seeds: from every window the smallest hash of its runs of ``SEED`` words is chosen, so equal
windows choose equal seeds, and neighbouring windows mostly share theirs.  A seed that only one
document has rules out all windows that chose it.  The remaining windows are compared across
all documents by a 64-bit hash of their words; repeats that overlap or touch are removed
as one passage, which is never shorter than a window.

Each task first compares its own documents.  What it can tell by itself it does not ask
about, so for one seed or window it sends a single question, however many of its documents
hold it, and a passage that a third of all documents share is spread over all tasks.

Words are split at ASCII white space and kept as they are.  Defined results: null texts have
no words; documents without an id neither lose words nor take them from others; rows that
share a doc_id never repeat each other; of a passage repeated within one document nothing is
removed; an empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from keyfold.llm.tables import read_table
from keyfold.llm.word_hashes import WordHashes, run_hashes

WINDOW = 13
SEED = 5
#: Seeds need only be told apart roughly, since windows are compared by longer hashes afterwards.
SEED_BITS = 40
#: Seeds or windows that a task compares at a time.
AT_ONCE = 3_000_000

QUESTIONS = "hash bigint, doc_id bigint, known boolean"
REMAINDER = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", BinaryType())


def seeds_of(hashes: np.ndarray) -> np.ndarray:
    """The seed that every window of a text chooses."""
    runs = (run_hashes(hashes, SEED) >> np.uint64(64 - SEED_BITS)).astype(np.int64)
    span = WINDOW - SEED + 1
    return np.lib.stride_tricks.sliding_window_view(runs, span).min(axis=1) if len(runs) >= span else runs[:0]


def questions(rows: Iterator[tuple[int, np.ndarray]], settle: Callable) -> Iterator[pa.RecordBatch]:
    """Rows of QUESTIONS from (doc_id, its distinct hashes).

    ``settle`` says which rows are known to be repeats from a document's id and the lowest
    and highest id with the same hash.
    """
    held, size = [], 0
    for doc_id, hashes in rows:
        held.append((np.full(len(hashes), doc_id), hashes))
        size += len(hashes)
        if size >= AT_ONCE:
            yield ask(*map(np.concatenate, zip(*held)), settle)
            held, size = [], 0
    if held:
        yield ask(*map(np.concatenate, zip(*held)), settle)


def ask(docs: np.ndarray, hashes: np.ndarray, settle: Callable) -> pa.RecordBatch:
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
    last = np.append(first[1:], len(docs)) - 1
    known = settle(docs, docs[first][group], docs[last[: len(first)]][group])
    told = first[known[first]]  # other tasks must still hear of a hash that is settled here
    docs, hashes = np.append(docs, docs[told]), np.append(hashes, hashes[told])
    known = np.append(known, np.zeros(len(told), bool))
    order = np.argsort(docs, kind="stable")  # rows of one document side by side take less space
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[order]), pa.array(docs[order]), pa.array(known[order])], ["hash", "doc_id", "known"]
    )


def ask_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of each document; one that two documents of a task share is settled."""

    def rows():
        words = WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if doc_id.is_valid:
                    yield doc_id.as_py(), np.unique(seeds_of(words.of_words(text.as_py().split())))

    return questions(rows(), lambda docs, lowest, highest: lowest < highest)


def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that chose shared seeds; one that an earlier document of the task has is settled."""

    def rows():
        words = WordHashes()
        for batch in batches:
            for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["seeds"]):
                if shared.is_valid:
                    hashes = words.of_words(text.as_py().split())
                    extended = np.isin(seeds_of(hashes), shared.values.to_numpy())
                    yield doc_id.as_py(), np.unique(run_hashes(hashes, WINDOW)[extended].view(np.int64))

    return questions(rows(), lambda docs, lowest, highest: lowest < docs)


def covered(words: int, starts: np.ndarray) -> np.ndarray:
    """Which words the windows at ``starts`` cover."""
    change = np.zeros(words + 1, np.int32)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return np.cumsum(change[:-1]) > 0


@F.arrow_udf(REMAINDER)
def without_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    hashes, results = WordHashes(), []
    for text, repeated in zip(texts, repeats):
        words = text.as_py().split()
        removed = np.zeros(len(words), bool)
        if repeated.is_valid:
            windows = run_hashes(hashes.of_words(words), WINDOW).view(np.int64)
            removed = covered(len(words), np.flatnonzero(np.isin(windows, repeated.values.to_numpy())))
            words = [word for word, gone in zip(words, removed.tolist()) if not gone]
        results.append({"n_words": len(removed), "n_removed": int(removed.sum()), "kept": b" ".join(words)})
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])
    return pa.array(results, kind)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document with repeats: doc_id and the hashes of its windows that an earlier one has."""
    # Settled rows stand alone, so they are spread by document instead of meeting by hash.
    same_hash = Window.partitionBy("hash", F.when(F.col("known"), F.col("doc_id")))
    seeds = (
        docs.mapInArrow(ask_seeds, QUESTIONS)
        .withColumn("asked", F.count(F.lit(1)).over(same_hash))
        .filter("known or asked > 1")
        .groupBy("doc_id").agg(F.collect_set("hash").alias("seeds"))
    )
    # A left join, like the one that removes the repeats: both then read one shuffle of the texts.
    return (
        docs.join(seeds, "doc_id", "left").mapInArrow(ask_windows, QUESTIONS)
        .withColumn("first", F.min("doc_id").over(same_hash))
        .filter("known or doc_id > first")
        .groupBy("doc_id").agg(F.collect_list("hash").alias("windows"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept, the remaining words joined by spaces."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = rows.join(repeated_windows(rows), "doc_id", "left").select(
        "doc_id", without_repeats("text", "windows").alias("found")
    )
    return found.select("doc_id", "found.n_words", "found.n_removed", F.col("found.kept").cast("string").alias("kept"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
