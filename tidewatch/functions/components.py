"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Every node points to another one of its component, at first to itself.  In each round the nodes, and those
    that they point to, turn to the least node that a neighbour's pointer leads to, and pointers are shortened.
    The rounds grow with the logarithm of the longest chain.  Only minima are taken, so a node with very many
    links doesn't hold up one task.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a is not null and b is not null").distinct()
    both = materialize(spark, both, "links")
    state = both.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("parent"), F.col("node").alias("grand"))
    state, before = materialize(spark, state, "components"), None
    while (digest := state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "grand"))).first()) != before:
        before = digest
        least = both.join(state.select(F.col("node").alias("b"), F.col("grand").alias("near")), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        seen = state.join(least, "node").withColumn("near", F.least("near", "grand"))
        turned = seen.select("node", "near").union(seen.select("parent", "near"))
        parents = materialize(spark, turned.groupBy("node").agg(F.min("near").alias("parent")), "components")
        grand = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        state = materialize(spark, parents.join(grand, "parent").select("node", "parent", "grand"), "components")
    return state.select("node", F.col("grand").alias("component"))
