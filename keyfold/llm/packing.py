"""Packing tokenised documents into training sequences of equal length.

Documents are tokenised, end with ``END_ID``, and are cut only if they are longer than a
sequence.  How often each length occurs decides which lengths share a sequence
(``bin_completion``); that table has at most one row per possible length, so the plan is
made in one place for any number of documents.  Every piece then takes the place that
its rank among the pieces of its length has in the plan.  Ranks are counted in buckets of
about ``BUCKET`` pieces, so a length that very many pieces share is spread over tasks.

The tokenizer must be one that lower-cases text, drops white space, splits words by a
pattern and spells them in byte letters.  Words are then independent of each other, and
each distinct word of a partition is tokenised once.  Words of Latin letters, digits and
ASCII signs go straight to the tokenizer's vocabulary model; all others take its
whole pipeline.  So does a whole text that spells out one of the tokenizer's added tokens,
such as ``<|endoftext|>``, which stands for a single id wherever it occurs.

Defined results: a null or empty text is a document of ``END_ID`` alone; repeated rows are
packed as often as they occur; very long texts give as many pieces as they need; an empty
table gives no sequences; other columns are not looked at.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm.bin_completion import pack
from keyfold.llm.tables import keep, read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
BUCKET = 1000
#: Distinct words remembered by a task.
REMEMBERED_WORDS = 1_000_000

#: Words that composition and lower-casing treat letter by letter: ASCII and Latin-1 letters.
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
ARROW_PIECES = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it is printable Latin-1, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self.added = [token["content"] for token in settings.get("added_tokens") or []]
        splitter = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        latin = splitter.replace(r"[\p{L}]", "[a-zß-öø-ÿ]").replace(r"[\p{N}]", "[0-9]")
        self.parts_of = re.compile(latin.replace(r"[^\s\p{L}\p{N}]", "[^a-zß-öø-ÿ0-9]")).findall
        self.letters = byte_letters()
        self.spell = self.tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            ids = b"".join([self.part(part) for part in self.parts_of(word.lower())])
        else:
            ids = self.encoded(word)
        self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = np.array([token.id for token in self.spell(letters)], "<u4").tobytes()
        return ids

    def of_text(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.parts.clear()
        if text and any(token in text for token in self.added):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def cut(ids: bytes) -> list[dict]:
    """A document's ids in pieces of at most one sequence."""
    size = 4 * SEQUENCE_TOKENS
    return [
        {"piece": number, "start": at // 4, "length": len(ids[at : at + size]) // 4, "ids": ids[at : at + size]}
        for number, at in enumerate(range(0, len(ids), size))
    ]


def tokenized(spark: SparkSession, tokenizer_json: str) -> Callable[[Column], Column]:
    """A column function from a text to its pieces."""
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_ID], "<u4").tobytes()

    @F.arrow_udf(PIECES)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_ids = WordIds(shared.value)
        for texts in batches:
            yield pa.array([cut(word_ids.of_text(text.as_py()) + end) for text in texts], ARROW_PIECES)

    return tokenize


def document_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit) for every piece of every document."""
    tokenize = tokenized(docs.sparkSession, tokenizer_json)
    return docs.select("doc_id", F.explode(tokenize("text")).alias("part")).select("doc_id", "part.*")


def places(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces go: keys (length, first rank), and per key (copies, first sequence, offset)."""
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for filling, bins in pack(counts, SEQUENCE_TOKENS):
        offset = 0
        for length in dict.fromkeys(filling):
            copies = filling.count(length)
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * bins
            offset += copies * length
        sequence += bins
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return (table[:, 0] << 48) + table[:, 1], table[:, 1:]


def placed(spark: SparkSession, counts: dict[int, int]) -> Callable[[Column, Column], Column]:
    """A column function from a piece's length and rank to its sequence and offset."""
    shared = spark.sparkContext.broadcast(places(counts))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        keys, table = shared.value
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        first, copies, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
        turn, slot = np.divmod(rank - first, copies)
        return pa.StructArray.from_arrays(
            [pa.array(sequence + turn), pa.array(offset + slot * length)], ["sequence_id", "offset"]
        )

    return place


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    ``pieces`` should be a written table, since it is read several times.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    buckets = F.lit([1 + counts.get(length, 0) // BUCKET for length in range(1, SEQUENCE_TOKENS + 1)])
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(buckets, F.col("length").cast("int")))
    rows = pieces.withColumn("bucket", bucket)
    in_order = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("before")
    )
    in_bucket = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("turn", in_bucket).join(before, ["length", "bucket"])
    rank = F.col("before") + F.col("turn") - 1
    place = placed(pieces.sparkSession, counts)
    return ranked.select(*pieces.columns, place("length", rank).alias("place")).select(*pieces.columns, "place.*")


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every piece of every document: its ids (little-endian 32-bit) and its place in a sequence."""
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = document_pieces(docs, file.read())
    return pack_pieces(keep(pieces, "packing"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed with the tokenizer that TOKENIZER_DIR offers."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packed_documents(read_table(spark, folder, "documents"), tokenizer_file)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
