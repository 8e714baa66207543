"""Finding secrets in texts: assignments, access keys, and strings that no tokenizer knows.

Kinds:

==========  ==========================================================================
``assign``  a value of at least 12 characters given to a name such as ``password``
``access``  an access key id, ``AKIA`` and at least 14 capitals or digits
``hex``     at least 16 lower-case hexadecimal digits
``random``  a string that falls into very short tokens
==========  ==========================================================================

A byte-pair vocabulary has long tokens for what people write often.  Words and paths take
few tokens, while random strings break into pieces of one or two characters.  A run of at
least ``LONG`` characters with fewer than ``CHARS_PER_TOKEN`` characters a token is
therefore reported as ``random``, unless it is one of the harmless random-looking strings:
digests (hexadecimal, as long as a common hash), UUIDs and plain numbers.  What one of the
first three kinds has found is not reported again.

Defined results: null and empty texts have no spans; repeated rows are judged alike; an empty
table gives an empty result; other columns are not looked at.  Spans are in code points, in
order of their start and then of the kinds above; those of one kind never overlap.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.spans import span_report
from keyfold.llm.tables import read_table

BASE_KINDS = ["assign", "access", "hex"]
LONG = 20
CHARS_PER_TOKEN = 1.8
PART_CHARS = 1000

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGNED_CHARS = 12
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
UNBROKEN = re.compile(f"[A-Za-z0-9+/_=-]{{{LONG},}}")
#: Hexadecimal digests as long as MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512; UUIDs; numbers.
HARMLESS = re.compile(
    r"(?i:(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)",
    re.ASCII,
)
#: How the vocabulary's tokenizer splits a text before it looks up byte pairs.
TOKEN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "spans array<struct<start:int,end:int,kind:string,value:string,chars_per_token:double>>"
ARROW_SPANS = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()),
            ("chars_per_token", pa.float64()),
        ]
    )
)


def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one token in base64 and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("secrets", pat_str=TOKEN_SPLIT, mergeable_ranks=known, special_tokens={})


def token_count(value: str, encoding: tiktoken.Encoding) -> int:
    """Tokens of a string, encoded in parts since an unbroken string takes more than linear time."""
    return sum(len(encoding.encode_ordinary(value[at : at + PART_CHARS])) for at in range(0, len(value), PART_CHARS))


def find(text: str, encoding: tiktoken.Encoding) -> list[tuple]:
    """(start, end, kind, value, characters per token or None) of every secret in a text."""
    base = [(m, "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
    base += [(m, kind) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    found = [(m.start(), m.end(), kind, m[0], None) for m, kind in base]
    taken = sorted((m.start(), m.end()) for m, _ in base)
    at = covered = 0
    for m in UNBROKEN.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            covered = max(covered, taken[at][1])
            at += 1
        if covered > m.start() or HARMLESS.fullmatch(m[0]):
            continue
        ratio = len(m[0]) / token_count(m[0], encoding)
        if ratio < CHARS_PER_TOKEN:
            found.append((m.start(), m.end(), "random", m[0], ratio))
    order = {kind: place for place, kind in enumerate([*BASE_KINDS, "random"])}
    return sorted(found, key=lambda span: (span[0], order[span[2]]))


def find_secrets(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans`` with start, end, kind, value, chars_per_token.

    ``rank_file`` is a byte-pair vocabulary in tiktoken's format, on the machine that starts the job.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [field.name for field in ARROW_SPANS.value_type]

    @F.arrow_udf(SPANS.removeprefix("spans "))
    def secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks.value)
        for texts in batches:
            yield pa.array(
                [[dict(zip(names, span)) for span in find(text.as_py() or "", encoding)] for text in texts], ARROW_SPANS
            )

    return docs.select("doc_id", secrets("text").alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(read_table(spark, folder, "documents"), rank_file)
    return found.select("doc_id", *span_report(BASE_KINDS))
