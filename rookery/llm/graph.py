"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node reachable.

    Each round hangs the neighbours of every node under the smallest of them,
    first those above the node and then those below, until nothing changes.
    Every round is written, so a lost executor costs no earlier round.
    """
    edges = materialize(_ordered(links), "links")
    state = _summary(edges)
    while True:
        for above in (True, False):
            both = edges.select(F.col("high").alias("u"), F.col("low").alias("v"))
            if above:
                both = both.unionByName(edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
            least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            joined = both.join(least, "u")
            if above:
                moved = joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
            else:
                moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                    least.select(F.col("u").alias("a"), F.col("m").alias("b")))
            edges = materialize(_ordered(moved), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    return (links.filter("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
            .distinct())


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())
