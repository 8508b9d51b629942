"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.sinks.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node it reaches.

    Alternating large-star and small-star steps (Kiveris et al., 2014) hang
    every node on the smallest neighbour known so far. The links shrink towards
    one star per component in a number of rounds that grows with the logarithm
    of the longest chain. Each step is one aggregation, which combines inside
    map tasks, and one join, so a node with very many links is no single task.
    Self-links and repeated links are ignored; no links give an empty table.
    """
    shared_root(links.sparkSession)
    edges = _distinct_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _distinct_links(_hang(both, F.col("b") > F.col("a")))
        edges = _distinct_links(_hang(edges, F.lit(True)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _distinct_links(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).distinct()


def _hang(edges: DataFrame, which) -> DataFrame:
    """Link each node's chosen neighbours, and the node itself, to the smallest of them all."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    # as many rows as nodes, so never sent whole to all executors, however small an estimate makes it
    moved = edges.where(which).join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b")))
