"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked if at most ``RADIUS`` of them differ,
and linked documents form a group together with all that their links reach.

Documents with equal fingerprints are one class, so the search runs over distinct
fingerprints.  These are cut into ``BLOCKS`` bytes: two that differ in at most ``RADIUS``
bits agree in at least BLOCKS - RADIUS bytes, so they meet in the shard of some choice of
as many bytes.  Members of a shard can only differ in the remaining bytes, hence a shard
never holds more than 256 ** RADIUS fingerprints, however much the documents resemble each
other, and its tree always fits in a task.

A shard's fingerprints stand in a BK-tree: a node's children are keyed by their distance
to it.  A search for everything within the radius of a fingerprint that is ``d`` away from a
node follows only the edges d - RADIUS to d + RADIUS.  All trees of a batch are built and
searched level by level as arrays, and each shard returns the links that hold its groups
together rather than every pair.

Words are split at ASCII white space, A-Z in lower case.  Defined results: texts with fewer
words than a shingle are one shingle; null texts and texts without words have fingerprint
zero and are linked like any other.  The group id is the smallest doc_id; documents
without an id never give a group its id unless all members lack one.  Rows that share a
doc_id are one document and stay or go together.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyfold.llm.components import connected_components
from keyfold.llm.tables import keep, read_table

SHINGLE_WORDS = 3
RADIUS = 2
BLOCKS = 8
HASH_SEED = 42
#: Fingerprints looked up at a time, which bounds the memory of a search.
QUERIES_AT_ONCE = 2048


def fingerprint_of(text: bytes | None) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(SHINGLE_WORDS, len(words)) - 1
    digest, spans = xxhash.xxh64_digest, zip(starts.tolist(), ends[last:].tolist())
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    counts = sum(
        np.unpackbits(hashes[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536)
    )
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_of(text.as_py()) for text in texts], pa.int64())


class Forest:
    """BK-trees over fingerprints; ``tree`` has the number of the first member for each."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints, self.tree = prints.view(np.uint64), tree
        items = np.flatnonzero(tree != np.arange(len(tree)))
        parents, edges, children = tree[items], [], []
        while len(items):
            edge, first, place = np.unique(
                self.edge(parents, self.distance(items, parents)), return_index=True, return_inverse=True
            )
            edges.append(edge)
            children.append(items[first])
            rest = np.ones(len(items), bool)
            rest[first] = False
            items, parents = items[rest], items[first][place[rest]]
        order = np.argsort(np.concatenate([*edges, np.empty(0, np.int64)]))
        self.edges = np.concatenate([*edges, np.empty(0, np.int64)])[order]
        self.children = np.concatenate([*children, np.empty(0, np.int64)])[order].astype(np.int64)

    def edge(self, node: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return node * 256 + distance

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and another member of its tree within the radius."""
        nodes = self.tree[queries]
        while len(nodes):
            distance = self.distance(queries, nodes)
            close = (distance <= RADIUS) & (queries != nodes)
            yield queries[close], nodes[close]
            wanted = [self.edge(nodes, distance + step) for step in range(-RADIUS, RADIUS + 1)]
            steps = [np.flatnonzero(distance + step > 0) for step in range(-RADIUS, RADIUS + 1)]
            found_queries, found_nodes = [], []
            for edges, rows in zip(wanted, steps):
                at = np.searchsorted(self.edges, edges[rows])
                inside = at < len(self.edges)
                rows, at = rows[inside], at[inside]
                exists = self.edges[at] == edges[rows]
                found_queries.append(queries[rows[exists]])
                found_nodes.append(self.children[at[exists]])
            queries, nodes = np.concatenate(found_queries), np.concatenate(found_nodes)


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest member of each item's group, after joining groups along links a-b."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def links_in(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together the groups of each shard; rows of a shard stand together."""
    new = np.append(True, (shard[1:] != shard[:-1]).any(axis=1))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(shard)))
    shared = np.repeat(sizes > 1, sizes)
    prints, tree = prints[shared], np.repeat(np.cumsum(sizes * (sizes > 1)) - sizes, sizes)[shared]
    forest, root = Forest(prints, tree), np.arange(len(prints))
    for start in range(0, len(prints), QUERIES_AT_ONCE):
        for a, b in forest.near(np.arange(start, min(len(prints), start + QUERIES_AT_ONCE))):
            root = join_groups(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (choice, shard, print) sorted by shard, which may run over batch ends."""
    kept = np.empty((0, 3), np.int64)
    for batch in batches:
        kept = np.concatenate([kept, np.stack([column.to_numpy() for column in batch.columns], axis=1)])
        if not len(kept):
            continue
        open_shard = (kept[:, :2] == kept[-1, :2]).all(axis=1).argmax()
        yield links_batch(kept[:open_shard])
        kept = kept[open_shard:]
    yield links_batch(kept)


def links_batch(rows: np.ndarray) -> pa.RecordBatch:
    a, b = links_in(rows[:, 2], rows[:, :2]) if len(rows) else (rows[:, 2], rows[:, 2])
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints, column ``print``, to their groups."""
    choices = []
    for number, left_out in enumerate(combinations(range(BLOCKS), RADIUS)):
        mask = sum(0xFF << (8 * i) for i in range(BLOCKS) if i not in left_out)
        signed = mask - (1 << 64) if mask >> 63 else mask
        shard = F.col("print").bitwiseAND(F.lit(signed))
        choices.append(F.struct(F.lit(number).cast("long").alias("choice"), shard.alias("shard")))
    rows = prints.select("print", F.explode(F.array(*choices)).alias("at")).select("at.*", "print")
    by_shard = rows.repartition("choice", "shard").sortWithinPartitions("choice", "shard", "print")
    return by_shard.mapInArrow(search_shards, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its fingerprint and component_id, the smallest doc_id of its group."""
    found = keep(docs.select("doc_id", fingerprints(F.col("text").cast("binary")).alias("print")), "simhash")
    classes = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(classes.select("print"))).withColumnRenamed("node", "print")
    linked = classes.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    components = linked.join(groups, "root").select("print", "component_id")
    return found.join(components, "print").select("doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; all columns stay as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    stay = near_copies(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("stay_id")).distinct()
    rows = docs.select(row.alias("row"))
    return rows.join(stay, F.col("row.doc_id").eqNullSafe(F.col("stay_id")), "left_semi").select("row.*")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and groups of near copies over the whole documents table."""
    return near_copies(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
