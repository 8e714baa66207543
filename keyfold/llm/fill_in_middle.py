"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut into units, each a word with the white space before it.  Two cuts between
units make a prefix, a middle and a suffix, and the middle is moved to the end behind
markers.  ``spm`` puts the suffix first, ``psm`` the prefix; ``plain`` texts stay as
they are.  Which form a document gets, and where it is cut, follows from a digest of its
doc_id alone, so every run rearranges a document in the same way.

Each batch is worked on as a whole in Arrow: all texts are split into lists of units, the
lists are flattened next to the row they came from, each unit gets its place in its row
and from it its role, and the units of one role are joined to one piece per row.

Defined results: a null text counts as empty; empty texts, and texts that hold a marker of
their own, stay plain; documents without an id are all cut by the same draw; repeated rows
are treated alike; an empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.llm.blocks import blocks
from keyfold.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
#: Shares, in percent, of texts that are rearranged and of those that start with the suffix.
REARRANGED, SUFFIX_STARTS = 50, 80
SEED = 42

UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: A byte that no UTF-8 text has, set behind every unit.
UNIT_END = b"\xff"
#: Text rearranged at a time.
BLOCK_BYTES = 16_000_000

PIECES = StructType().add("n", "long").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")


def remainder(numbers: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, divisors), divisors))


def pieces_of(texts: pa.Array, draws: list[pa.Array]) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix as cut by two draws."""
    ended = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\0" + UNIT_END)
    units = pc.split_pattern(ended, pattern=UNIT_END)  # with an empty unit at the end of every text
    n = pc.cast(pc.subtract(pc.list_value_length(units), 1), pa.int64())
    cuts = [remainder(draw, pc.add(n, 1)) for draw in draws]
    first, last = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    begins = pc.cast(units.offsets.slice(0, len(units)), pa.int64())
    places = pc.subtract(pa.array(np.arange(len(flat))), pc.take(pc.subtract(begins, begins[0]), parents))
    after_first = pc.greater_equal(places, pc.take(first, parents))
    after_last = pc.greater_equal(places, pc.take(last, parents))
    roles = [
        (pc.invert(after_first), first),
        (pc.and_not(after_first, after_last), pc.subtract(last, first)),
        (after_last, pc.add(pc.subtract(n, last), 1)),
    ]
    pieces = []
    for role, sizes in roles:
        ends = pc.cast(pc.cumulative_sum(sizes), pa.int32())
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, role)), pa.scalar(b"", flat.type)))
    return n, pieces


def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.StructArray:
    """The output text of each row in its form, and the sizes of its pieces."""
    n, (prefix, middle, suffix) = pieces_of(texts, [first, second])

    def joined(*parts: pa.Array | str) -> pa.Array:
        scalars = [pa.scalar(x.encode(), texts.type) if isinstance(x, str) else x for x in (*parts, "")]
        return pc.binary_join_element_wise(*scalars)

    plain = pc.equal(forms, PLAIN)
    output = pc.if_else(
        pc.equal(forms, SUFFIX_FIRST),
        joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
        joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
    )
    chars = [
        pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(pc.cast(x, pa.string())), pa.int64()))
        for x in (prefix, middle)
    ]
    output = pc.cast(pc.if_else(plain, texts, output), pa.string())
    return pa.StructArray.from_arrays([n, *chars, output], ["n", "prefix_chars", "middle_chars", "output"])


@F.arrow_udf(PIECES)
def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
    parts = [rearrange(*[x[part] for x in (texts, first, second, forms)]) for part in blocks(texts.to_pylist(), BLOCK_BYTES)]
    return pa.concat_arrays(parts)


def fill_in_middle(
    docs: DataFrame, rearranged_share: int = REARRANGED, suffix_first_share: int = SUFFIX_STARTS, seed: int = SEED
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n (units), form, prefix_chars, middle_chars and output.

    The shares are percentages.  The numbers of characters are null for plain texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    stays = (text == "") | text.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (draws[2] % 100 >= rearranged_share)
    form = F.when(stays, PLAIN).when(draws[3] % 100 < suffix_first_share, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    drawn = docs.select("doc_id", text.cast("binary").alias("text"), draws[0].alias("a"), draws[1].alias("b"), form.alias("form"))
    made = drawn.select("doc_id", "form", rearranged("text", "a", "b", "form").alias("made"))
    return made.select("doc_id", "made.n", "form", "made.prefix_chars", "made.middle_chars", "made.output")


def original(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    def turned(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(output, rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*)\z", order)

    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, turned(PREFIX, SUFFIX, "$1$3$2"))
        .otherwise(turned(SUFFIX, PREFIX, "$2$3$1"))
    )


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
