"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutscape.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``links`` (a, b): the smallest node it reaches.

    Two steps alternate until nothing changes. First each node's larger neighbours are linked
    to the smallest node around it, then the node itself and its smaller neighbours. Links
    only move towards smaller nodes and never grow in number; the rounds grow with the
    logarithm of the longest path. A link from a node to itself keeps the node.
    """
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        near = both.join(_smallest(both), "a").where("b > a")
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = moved.join(_smallest(moved), "a")
        pairs = low.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", "m"))
        edges = materialize(pairs.where("a <> b").distinct(), "links")
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(leaves.select("component", "component")).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
