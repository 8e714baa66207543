"""A quality classifier: an additive model with pairwise interactions over features of a text.

Boosting goes round the features again and again; each turn fits a tree of at most four
leaves on a single feature and adds a small share of it to that feature's lookup table.
The pairs of features that explain most of what is left get tables of their own in the
same way.  A document's score is then a sum of table entries, one for each feature and
pair, found by the bins its features fall in.

The features describe form, not content: lengths, the shares of kinds of characters,
and how far words and lines repeat.

The model is fitted on a sample of about ``SAMPLE`` labelled documents, chosen by a hash
of their ids.

Defined results: null and empty texts have zero for every feature and get the score that
such texts earn; without labels every score is 0.5.  A document with several labels counts
as their average, rounded up.  Repeated rows are scored alike, very long texts are read
whole, and other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from keyfold.llm.tables import hash_remainder, read_table

SAMPLE = 20_000
BINS = 64
PAIR_BINS = 16
PAIRS = 6
ROUNDS = 120
RATE = 0.15
SMALLEST_LEAF = 5.0

CHARACTERS = np.zeros((256, 6))
for _kind, _characters in enumerate(
    [
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b".,;:?'\"-",
        b"!",
        b"#$%&*+/<=>@[\\]^_`{|}~",
        b"\n",
    ]
):
    CHARACTERS[list(_characters), _kind] = 1
FEATURES = [
    "log_words", "word_length", "upper", "digits", "punctuation", "exclamation", "symbols", "line_ends",
    "distinct_words", "distinct_lines", "repeated_neighbours",
]


def features_of(text: bytes | None) -> list[float]:
    """The numbers that the model looks at, in the order of FEATURES."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    lines = text.split(b"\n")
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CHARACTERS / len(text)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(words))), len(text) / len(words), *kinds.tolist(),
        len(set(words)) / len(words), len(set(lines)) / len(lines), repeated / len(words),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([features_of(text.as_py()) for text in texts], pa.list_(pa.float64()))


def leaf_values(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best constant step of each part, given sums of gradient and curvature."""
    return gradient / (weight + 1.0)


def cut_gains(gradient: np.ndarray, weight: np.ndarray, axis: int) -> np.ndarray:
    """The gain of every cut of a table along one axis; minus infinity where a side would be too small."""
    others = tuple(i for i in range(gradient.ndim) if i != axis)
    g, h = gradient.sum(axis=others).cumsum(), weight.sum(axis=others).cumsum()
    left_g, left_h, right_g, right_h = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g[-1] ** 2 / (h[-1] + 1)
    return np.where((left_h < SMALLEST_LEAF * 0.1) | (right_h < SMALLEST_LEAF * 0.1), -np.inf, gain)


def best_gain(gradient: np.ndarray, weight: np.ndarray) -> float:
    """The gain of the best cut of a table, or 0."""
    return max(cut_gains(gradient, weight, axis).max(initial=0.0) for axis in range(gradient.ndim))


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """A tree over a table of bins: the step of every bin, and the tree's gain.

    In a table of two features the first cut is chosen together with those that follow it, since
    neither feature may tell anything by itself.
    """

    def halves(at: int, axis: int) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(zip(*(np.split(x, [at], axis) for x in (gradient, weight))))

    cuts = [(float(gain), at, axis) for axis in range(gradient.ndim) for at, gain in enumerate(cut_gains(gradient, weight, axis), 1)]
    cuts = [cut for cut in cuts if cut[0] > -np.inf] if depth else []
    if gradient.ndim > 1 and depth > 1:
        cuts = [(gain + sum(best_gain(g, h) for g, h in halves(at, axis)), at, axis) for gain, at, axis in cuts]
    gain, at, axis = max(cuts, default=(0.0, 0, 0))
    if gain <= 0:
        return np.full(gradient.shape, leaf_values(gradient.sum(), weight.sum())), 0.0
    parts = [shallow_tree(g, h, depth - 1) for g, h in halves(at, axis)]
    return np.concatenate([steps for steps, _ in parts], axis), gain


def bins_of(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(edges, values.T)], axis=1)


def coarse_bins(bins: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bins for tables of pairs: at most ``PAIR_BINS``, or all that a feature with fewer values has."""
    return bins * PAIR_BINS // np.maximum(PAIR_BINS, [len(e) + 1 for e in edges])


def boost(tables: list, cells: list[np.ndarray], target: np.ndarray, total: np.ndarray, rounds: int) -> np.ndarray:
    """Add ``rounds`` rounds of trees to the tables, one table after the other; returns the new sums."""
    for _ in range(rounds):
        for table, cell in zip(tables, cells):
            gradient, weight = residuals(target, total, cell, table.size)
            steps, _ = shallow_tree(gradient.reshape(table.shape), weight.reshape(table.shape))
            table += RATE * steps
            total = total + RATE * steps.ravel()[cell]
    return total


def residuals(target: np.ndarray, total: np.ndarray, cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    chance = 1 / (1 + np.exp(-total))
    return np.bincount(cell, target - chance, size), np.bincount(cell, chance * (1 - chance), size)


def fit(values: np.ndarray, target: np.ndarray) -> dict:
    """The model: bin edges, a start value, a table per feature and a table per chosen pair."""
    if not len(target):
        return {"edges": [], "start": 0.0, "single": [], "pairs": [], "double": []}
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    bins = bins_of(values, edges)
    rate = (target.sum() + 1) / (len(target) + 2)
    start = float(np.log(rate / (1 - rate)))
    single = [np.zeros(len(e) + 1) for e in edges]
    total = boost(single, list(bins.T), target, np.full(len(target), start), ROUNDS)
    coarse = coarse_bins(bins, edges)
    gains = {}
    for a, b in combinations(range(len(edges)), 2):
        gradient, weight = residuals(target, total, coarse[:, a] * PAIR_BINS + coarse[:, b], PAIR_BINS**2)
        gains[a, b] = shallow_tree(gradient.reshape(PAIR_BINS, -1), weight.reshape(PAIR_BINS, -1))[1]
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    double = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in pairs]
    boost(double, [coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in pairs], target, total, ROUNDS // 2)
    return {"edges": edges, "start": start, "single": single, "pairs": pairs, "double": double}


def predict(model: dict, values: np.ndarray) -> np.ndarray:
    """Probabilities of good quality: sums of table entries, all documents at once."""
    total = np.full(len(values), model["start"])
    if model["edges"] and len(values):
        bins = bins_of(values, model["edges"])
        coarse = coarse_bins(bins, model["edges"])
        for table, cell in zip(model["single"], bins.T):
            total += table[cell]
        for table, (a, b) in zip(model["double"], model["pairs"]):
            total += table[coarse[:, a], coarse[:, b]]
    return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame) -> dict:
    """A model from documents and labels with doc_id and quality."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality"))
    count = known.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * (SAMPLE / max(1, count))
    sample = docs.filter(chosen).select("doc_id", text_features(F.col("text").cast("binary")).alias("features"))
    rows = sorted(tuple(x) for x in sample.join(known.filter(chosen), "doc_id").select("features", "quality").collect())
    values = np.array([features for features, _ in rows]).reshape(len(rows), len(FEATURES))
    return fit(values, np.array([quality for _, quality in rows]))


def scorer(spark: SparkSession, model: dict) -> Callable[[Column], Column]:
    """A column function from text to its probability of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = np.array([features_of(text.as_py()) for text in texts]).reshape(len(texts), len(FEATURES))
        return pa.array(predict(shared.value, values))

    return lambda text: score(text.cast("binary"))


def held_out() -> Column:
    """Documents kept from training, to measure accuracy on."""
    return F.coalesce(hash_remainder("doc_id", 3) == 1, F.lit(False))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of documents not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out())
    score = scorer(spark, train(docs.filter(~held_out()), labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
