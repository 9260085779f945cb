"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The number of links never grows, no node's links meet in one
    task, and the rounds grow with the logarithm of the longest chain.  Loops and null ends are ignored.
    """
    edges = materialize(spark, _downward(links.select("a", "b")), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        upward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        upward = materialize(spark, _downward(upward), "components")
        least = upward.groupBy("a").agg(F.min("b").alias("least"))
        moved = upward.join(least, "a")
        edges = materialize(spark, _downward(
            moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(moved.select("a", F.col("least").alias("b")))
        ), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
