"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node``, ``root``.

    ``edges`` has the long columns ``a`` and ``b``, in any order and with
    repeats. Nodes without an edge to another node are not in the result.

    Alternates two steps until nothing changes, which takes a number of steps
    that grows with the logarithm of the graph: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Each step is
    an aggregation and a join. A node with very many neighbours is
    pre-aggregated in the one, but one task joins all its edges, two numbers each.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    pairs = saved(pairs, "components")
    before = None
    while True:
        pairs = saved(_to_smallest(_to_smallest(pairs, larger=True), larger=False), "components")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def _to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one.

    ``pairs`` holds each edge once, as ``u`` > ``v``.
    """
    if larger:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        # The larger neighbours of n are the u of the edges whose v is n.
        linked = pairs.join(smallest, pairs.v == smallest.n).select("u", F.col("m").alias("v"))
    else:
        smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "n")
        moved = pairs.join(smallest, pairs.u == smallest.n).select(F.col("v").alias("u"), F.col("m").alias("v"))
        linked = moved.union(smallest.select(F.col("n").alias("u"), F.col("m").alias("v")))
    return linked.where("u != v").distinct()
