"""Connected components of a large graph, by its edges alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger neighbours (or else it and its smaller ones) to the least of itself and its neighbours."""
    near = _both_ways(edges) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.join(least, "a")
    if larger:
        out = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(tied.select("a", F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its least node.

    Larger and smaller neighbours are tied to the least one by turns until every
    node is tied to its component's least node directly, which takes a number of
    turns in the order of the logarithm of the longest path.
    """
    edges = stored(edges.filter("a != b").select("a", "b").distinct(), "edges")
    size = None
    while True:
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False), "edges")
        # Done when no node is both tied to a smaller one and the least of others.
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.countDistinct("a")).first()
        if mark[0] == mark[2] and mark == size:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        size = mark
