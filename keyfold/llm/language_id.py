"""Language identification with a string kernel.

Texts are compared by the character n-grams they share: a blended-spectrum presence
kernel counts the distinct n-grams of 1 to ``LONGEST`` characters that two texts have in
common, divided by the geometric mean of what each has.  Kernel ridge regression, one
output per language against the rest, runs on the Nystroem features of ``LANDMARKS``
training texts.  As the kernel is a product of presence vectors, landmarks and
regression weights fold into one table with a weight per n-gram and language; a batch
of documents is then scored by the product of its presence matrix with that table.

Before comparison letters are lower-cased, and whatever is no letter becomes one
space.  n-grams are numbered by a hash into ``N_GRAMS`` places.

The model is fitted on a sample of labelled texts: at most ``SAMPLE`` documents, shared
evenly among languages and chosen by a hash of their ids and texts, whatever ids are
missing or repeated.  Of equal documents the sample has one.

Defined results: a text that is null or without letters is ``und`` with score 0, and so
is every text if there was nothing to learn from.  Of equal scores the language first in
the alphabet wins.  Very long texts are read whole.  Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from keyfold.llm.tables import hash_remainder, read_table

LONGEST = 4
N_GRAMS = 1 << 18
SAMPLE = 3000
LANDMARKS = 300
RIDGE = 1e-3
UNKNOWN = "und"
HASH_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def letters_of(text: str) -> np.ndarray:
    """Code points of a text in lower case, each run of other characters as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (codes >= 97) & (codes <= 122)
    wide = np.flatnonzero(codes >= 128)
    if len(wide):
        kinds, places = np.unique(codes[wide], return_inverse=True)
        letter[wide] = np.array([chr(c).isalpha() for c in kinds])[places]
    if not letter.any():
        return codes[:0]
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[letter | np.append(True, letter[:-1])]
    return np.concatenate([[32], codes, [32]]).astype(np.uint32)


def n_grams_of(text: str | None, places: np.ndarray) -> np.ndarray:
    """Numbers of the distinct n-grams of a text; ``places`` is scratch space of N_GRAMS integers."""
    codes = letters_of(text) if text else np.empty(0, np.uint32)
    if not len(codes):
        return np.empty(0, np.int32)
    grams, mixed = [], np.zeros(len(codes), np.uint32)
    for size in range(LONGEST):
        if len(codes) <= size:
            break
        mixed = (mixed[: len(codes) - size] ^ codes[size:]) * HASH_FACTORS[size]
        mixed ^= mixed >> np.uint32(15)
        grams.append(mixed & np.uint32(N_GRAMS - 1))
    grams = np.concatenate(grams).astype(np.int32)
    order = np.arange(len(grams), dtype=np.int32)
    places[grams] = order
    return grams[places[grams] == order]


@F.arrow_udf(BinaryType())
def n_gram_sets(texts: pa.Array) -> pa.Array:
    """The n-grams of each text as 32-bit integers, which take far less room than a list."""
    places = np.empty(N_GRAMS, np.int32)
    return pa.array([n_grams_of(text.as_py(), places).tobytes() for text in texts], pa.binary())


def presence(sets: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 over the vocabulary, divided by the root of each set's full size."""
    rows = np.zeros((len(sets), len(vocabulary)), np.float32)
    for row, grams in zip(rows, sets):
        at = np.searchsorted(vocabulary, grams)
        known = at < len(vocabulary)
        at, grams = at[known], grams[known]
        row[at[vocabulary[at] == grams]] = 1 / np.sqrt(max(1, len(grams)))
    return rows


def fit(sets: list[np.ndarray], labels: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages, and the weight of every n-gram for each of them."""
    languages = sorted(set(labels))
    if not languages:
        return [], np.zeros((N_GRAMS, 0), np.float32)
    of_language = [[i for i, label in enumerate(labels) if label == language] for language in languages]
    chosen = [i for turn in zip_longest(*of_language) for i in turn if i is not None][:LANDMARKS]
    vocabulary = np.unique(np.concatenate([sets[i] for i in chosen]))
    landmarks = presence([sets[i] for i in chosen], vocabulary)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    large = values > values[-1] * 1e-6
    whiten = vectors[:, large] / np.sqrt(values[large])
    features = np.concatenate(
        [presence(sets[i : i + 256], vocabulary) @ landmarks.T for i in range(0, len(sets), 256)]
    ) @ whiten
    targets = np.array(labels)[:, None] == np.array(languages)
    weight = 1 / (targets.sum(axis=0) @ targets.T)[:, None]
    gram = features.T @ (features * weight) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (targets * weight))
    table = np.zeros((N_GRAMS, len(languages)), np.float32)
    table[vocabulary] = landmarks.T @ (whiten @ solved)
    return languages, table


def training_sample(rows: DataFrame, counts: dict[str, int]) -> DataFrame:
    """lang and text of equally many rows of each language, whose numbers of rows are ``counts``."""
    most = max(1, SAMPLE // len(counts))
    # Twice the rows needed, so that hardly any language falls short of its part.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * most / n)])
    place = F.xxhash64("doc_id", "text")
    drawn = rows.select("lang", "text", place.alias("place")).filter(
        F.pmod("place", F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")]
    )
    in_order = Window.partitionBy("lang").orderBy("place")
    return (
        drawn.dropDuplicates(["lang", "place"]).withColumn("turn", F.row_number().over(in_order))
        .filter(F.col("turn") <= most).select("lang", "text")
    )


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """A model from documents with text and lang; rows without either teach nothing."""
    rows = labelled.filter("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    sample = training_sample(rows, counts).select("lang", n_gram_sets("text").alias("grams"))
    found = sorted((row["lang"], bytes(row["grams"])) for row in sample.collect() if row["grams"])
    return fit([np.frombuffer(grams, np.int32) for _, grams in found], [lang for lang, _ in found])


def classifier(spark: SparkSession, model: tuple[list[str], np.ndarray]) -> Callable[[Column], Column]:
    """A column function from text to struct<lang_pred, score>."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        languages, table = shared.value
        places = np.empty(N_GRAMS, np.int32)
        names, scores = [], []
        for text in texts:
            grams = n_grams_of(text.as_py(), places)
            if len(grams) and languages:
                row = np.ones(len(grams), np.float32) @ table[grams] / np.sqrt(len(grams))
                names.append(languages[row.argmax()])
                scores.append(min(1.0, max(0.0, float(row.max()))))
            else:
                names.append(UNKNOWN)
                scores.append(0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return classify


def drop_unidentified(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` without texts in no known language; all columns stay as they are.

    If no language is known, only texts without letters go.
    """
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = classifier(docs.sparkSession, model)(F.col("row.text"))
    return docs.select(row.alias("row")).select("row", found.alias("found")).filter(
        F.col("found.lang_pred") != UNKNOWN
    ).select("row.*")


def held_out() -> Column:
    """Documents kept from training, to measure accuracy on."""
    return F.coalesce(hash_remainder("doc_id", 3) == 1, F.lit(False))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = read_table(spark, folder, "documents")
    classify = classifier(spark, train(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), classify("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
