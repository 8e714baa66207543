"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Every ``node`` of the links (a, b) with the smallest node it is connected to, ``root``.

    Alternating star contractions: each node first points its larger neighbours, then
    its smaller ones, at the smallest node it knows, until every component is one star.
    The number of passes grows with the logarithm of the number of nodes.  Each pass is
    written out, and a node with very many links is only ever reduced to a minimum and
    joined, never gathered.
    """
    links = keep(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    before = None
    while (now := fingerprint(links)) != before:
        before = now
        links = keep(small_star(large_star(links)), "components")
    return links


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("lowest"))
    larger = both.filter("root > node").join(lowest, "node")
    return larger.select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("root").alias("lowest"))
    others = links.join(lowest, "node").filter("root <> lowest")
    return (
        others.select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        .unionByName(lowest.withColumnRenamed("lowest", "root"))
        .distinct()
    )
