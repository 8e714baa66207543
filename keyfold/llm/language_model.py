"""Scoring texts with an n-gram model of the whole corpus.

Every word, pair and triple of words in the training documents is counted, however rare it
is and however large the corpus.  Such a model outgrows any single machine, so it is a trie
in shards: n-grams are dealt over them by hash, which splits the successors of a frequent
context evenly.

Documents are first gathered in blocks.  A block sends each distinct n-gram once to its
shard, with its number of occurrences in training documents.  The shard adds these up in a
compact trie (:class:`Trie`), finds each n-gram there by its context and then among the
successors of that context, and answers the blocks, which work out their documents' scores.
A block never sends more messages than it has n-grams, so they grow with the corpus.

n-grams are told apart by ``CODE_BITS`` bits of hashes: among ten billion, one in some
millions shares the count of another.  Counts of words are exact.  Those of longer n-grams
are quantised to ``STEPS`` steps for each doubling, an error below 0.2 %.

Probabilities are smoothed with a Dirichlet prior: each context counts ``PRIOR`` occurrences
more, dealt out as the next shorter context predicts.  The shortest level adds ``ADDED`` to
every count, with one more place for all unseen words.

Words are split at ASCII white space, A-Z in lower case, and every document ends with an end
token, which is also the context of its first word.  Defined results: null and empty
texts consist of the end token; repeated rows count and are scored as often as they occur;
without training documents every token is unseen; other columns are passed on in a struct
of their own, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from keyfold.llm.blocks import blocks as cut_blocks
from keyfold.llm.elias_fano import EliasFano, search_within
from keyfold.llm.packed_integers import from_planes, from_steps, to_planes, to_steps
from keyfold.llm.tables import hash_remainder, keep, read_table
from keyfold.llm.word_hashes import FACTOR, WordHashes, run_hashes

ADDED = 0.1
PRIOR = 2.0
#: The end token; no UTF-8 text holds this byte.
END = b"\xff"
#: Text that is asked about and scored together.
BLOCK_BYTES = 4_000_000
#: Tokens of the corpus for each shard of the trie.
SHARD_TOKENS = 1_000_000
CODE_BITS = 56
#: A pair or triple has a code of three parts: bits of its own hash, which deal it to a shard,
#: of its context's hash, and again of its own, which tell the successors of a context apart.
DEALT_BITS, CONTEXT_BITS, SUCCESSOR_BITS = 20, 18, 18
STEPS = 256

QUESTIONS = "shard int, block bigint, codes binary, n binary"
ANSWERS = "block bigint, shard int, found binary, words bigint"
FOUND = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (number, row, training, text) in blocks, with their texts as one compressed text."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        texts = [(text or b"").lower() for batch in held for text in batch["text"].to_pylist()]
        training = [known for batch in held for known in batch["training"].to_pylist()]
        words = np.array([len(text.split()) for text in texts]) + 1
        text = b" ".join([END, *[part for text in texts for part in (text, END)]])
        columns = {
            "block": held[0]["number"][:1],
            "n_tokens": pa.array([words.sum()], pa.int64()),
            "train_tokens": pa.array([words[training].sum()], pa.int64()),
            "size": pa.array([len(text)], pa.int64()),
            "text": pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary()),
            "training": pa.array([training]),
            "rows": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays([batch["row"] for batch in held])),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in cut_blocks(texts, BLOCK_BYTES):
            held.append(batch.slice(part.start, part.stop - part.start))
            size += sum(len(text or b"") for text in texts[part])
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def stream_of(text: bytes, size: int) -> np.ndarray:
    """The word hashes of a block: an end token, then every document with its own."""
    return WordHashes().of_words(pa.decompress(text, size, "zstd", asbytes=True).split())


def codes_of(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, pairs and triples that end after the first token, and which places have triples.

    No triple reaches over the end of a document.  Codes of single words are odd, others even.
    """
    inner = np.flatnonzero(stream[1:-1] != stream[0])
    words, pairs, triples = [run_hashes(stream, size) for size in (1, 2, 3)]
    unused = np.uint64(64 - CODE_BITS)

    def in_context(contexts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        dealt = grams >> np.uint64(64 - DEALT_BITS) << np.uint64(CODE_BITS - DEALT_BITS)
        context = contexts >> np.uint64(64 - CONTEXT_BITS) << np.uint64(SUCCESSOR_BITS)
        return dealt | context | (grams << np.uint64(DEALT_BITS) >> np.uint64(64 - SUCCESSOR_BITS))

    longer = np.concatenate([in_context(words[:-1], pairs), in_context(pairs[:-1], triples)[inner]])
    return np.concatenate([words[1:] >> unused | np.uint64(1), longer & ~np.uint64(1)]), inner + 1


def shard_edges(shards: int) -> np.ndarray:
    """The codes at which a new shard begins."""
    return np.array([(i << CODE_BITS) // shards for i in range(1, shards)], np.uint64)


def ask(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from blocks to their questions, one for each shard that has any of their n-grams."""

    edges = shard_edges(shards)

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, size, text, training in zip(*[batch[name] for name in ("block", "size", "text", "training")]):
                stream = stream_of(text.as_py(), size.as_py())
                codes, inner = codes_of(stream)
                document = np.cumsum(stream[:-1] == stream[0]) - 1
                counts = np.array(training.as_py(), np.float64)[document]
                codes, places = np.unique(codes, return_inverse=True)
                n = np.bincount(places, np.concatenate([counts, counts, counts[inner]])).astype(np.uint32)
                cuts = np.searchsorted(codes, edges)
                split = enumerate(zip(np.split(codes, cuts), np.split(n, cuts)))
                parts = [(shard, part, counts) for shard, (part, counts) in split if len(part)]
                columns = [
                    pa.array([shard for shard, _, _ in parts], pa.int32()),
                    pa.array([number.as_py()] * len(parts), pa.int64()),
                    pa.array([to_steps(part) for _, part, _ in parts], pa.binary()),
                    pa.array([to_planes(part) for _, _, part in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "codes", "n"])

    return questions


class Trie:
    """The n-grams of a shard in two levels: words with their counts, and contexts with their successors.

    Sorted words, sorted contexts and the pointers from contexts to their successors are monotone
    sequences in Elias-Fano form.  The successors of a context stand together in ascending order, with
    quantised counts.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        single = (codes & np.uint64(1)) == 1
        self.words, self.word_counts = EliasFano(codes[single]), counts[single]
        contexts, successors = self.split(codes[~single])
        contexts, begins = np.unique(contexts, return_index=True)
        self.contexts, self.pointers = EliasFano(contexts), EliasFano(np.append(begins, len(successors)))
        self.successors = successors.astype(np.uint32)
        self.quantised = (1 + np.round(STEPS * np.log2(counts[~single]))).astype(np.uint16)

    @staticmethod
    def split(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The contexts of n-grams, as dealt to the shard, and their successors."""
        bits = np.uint64(SUCCESSOR_BITS)
        return (codes >> bits).astype(np.int64), (codes & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Counts of words, quantised counts of longer n-grams, and 0 for what the trie does not have."""
        result = np.zeros(len(codes), np.uint64)
        single = (codes & np.uint64(1)) == 1
        places = self.words.find(codes[single])
        result[np.flatnonzero(single)[places >= 0]] = self.word_counts[places[places >= 0]]
        contexts, successors = self.split(codes[~single])
        known = self.contexts.find(contexts)
        inside = np.flatnonzero(known >= 0)
        begins, ends = self.pointers.at(known[inside]), self.pointers.at(known[inside] + 1)
        places = search_within(self.successors, begins, ends, successors[inside])
        longer = np.flatnonzero(~single)[inside[places >= 0]]
        result[longer] = self.quantised[places[places >= 0]]
        return result


def answer(questions: pa.Table) -> pa.Table:
    """What the training documents hold of the n-grams that the blocks ask a shard about."""
    asked = [from_steps(codes.as_py()) for codes in questions["codes"]]
    counts = np.concatenate([from_planes(n.as_py(), np.uint32) for n in questions["n"]])
    used = counts > 0
    codes, places = np.unique(np.concatenate(asked)[used], return_inverse=True)
    trie = Trie(codes, np.bincount(places, counts[used], len(codes)).astype(np.uint64))
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "found": pa.array([to_planes(trie.look_up(part)) for part in asked], pa.binary()),
            "words": pa.array([len(trie.words)] * len(asked), pa.int64()),
        }
    )


def chances(stream: np.ndarray, n: np.ndarray, inner: np.ndarray, room: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token after the first: its word's count, its probability alone, and the one in its context."""
    size = len(stream) - 1
    words, pairs, triples = n[:size], n[size : 2 * size], n[2 * size :]
    alone = (words + ADDED) / room
    # The first context is an end token, and so is the last word.
    found = (pairs + PRIOR * alone) / (np.append(words[-1], words[:-1]) + PRIOR)
    found[inner] = (triples + PRIOR * found[inner]) / (pairs[inner - 1] + PRIOR)
    return words, alone, found


def score_blocks(tokens: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function from a block and its answers to the scores of its documents."""
    room = tokens + ADDED * (distinct + 1)

    def scores(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        stream = stream_of(blocks["text"][0].as_py(), blocks["size"][0].as_py())
        codes, inner = codes_of(stream)
        codes, places = np.unique(codes, return_inverse=True)
        found = np.concatenate([from_planes(x.as_py(), np.uint64) for x in answers["found"]])
        n = found.astype(np.float64)
        longer = ((codes & np.uint64(1)) == 0) & (found > 0)
        n[longer] = np.exp2((n[longer] - 1) / STEPS)
        words, alone, likely = chances(stream, n[places], inner, room)
        ends = np.flatnonzero(stream == stream[0])
        per_document = lambda values: np.add.reduceat(values, ends[:-1])
        rows = blocks["rows"][0].values
        columns = [
            np.diff(ends), per_document((words > 0).astype(np.int64)), np.full(len(rows), tokens, np.int64),
            per_document(np.log10(alone)), per_document(np.log10(likely)),
        ]
        names = [field.split()[0] for field in FOUND.split(", ")]
        return pa.table({"row": rows, "found": pa.StructArray.from_arrays([pa.array(x) for x in columns], names)})

    return scores


def score(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` without text as struct column ``row``, and ``found`` with its scores by a model of the corpus.

    The model learns from the documents for which ``training`` holds.  ``found`` has n_tokens, n_known,
    train_tokens, base_score (words alone) and score (in context).
    """
    others = docs.drop("text").schema
    block = StructType().add("block", "long").add("n_tokens", "long").add("train_tokens", "long").add("size", "long")
    block = block.add("text", "binary").add("training", ArrayType(BooleanType())).add("rows", ArrayType(others))
    texts = docs.select(
        F.monotonically_increasing_id().alias("number"),
        F.struct(*[F.col(f"`{name}`") for name in others.names]).alias("row"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col("text").cast("binary").alias("text"),
    )
    blocks = keep(texts.mapInArrow(gather, block), "word-blocks")
    size = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    shards = 1 + (size[0] or 0) // SHARD_TOKENS
    questions = blocks.select("block", "size", "text", "training").mapInArrow(ask(shards), QUESTIONS)
    answers = keep(questions.groupBy("shard").applyInArrow(answer, ANSWERS), "n-gram-counts")
    distinct = answers.groupBy("shard").agg(F.max("words").alias("words")).agg(F.sum("words")).first()[0] or 0
    scores = score_blocks(size[1] or 0, distinct)
    result = StructType().add("row", blocks.schema["rows"].dataType.elementType).add("found", StructType.fromDDL(FOUND))
    return blocks.select("block", "size", "text", "rows").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scores, result)


def held_out() -> Column:
    """Documents kept from training."""
    return F.coalesce(hash_remainder("doc_id", 10) == 0, F.lit(False))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of the documents not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return score(docs, ~F.col("held_out")).select("row.doc_id", "row.held_out", "found.*")
