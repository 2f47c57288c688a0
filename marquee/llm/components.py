"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join one row of facts per key to rows, of which one key may hold a large share.

    Facts come from an aggregation by the key, and a plain join would keep its
    partitioning, which fixes a key to one task. The hash as a second key has
    both sides shuffled for the join, and adaptive execution can split them.
    """
    hashed = F.xxhash64(key)
    joined = rows.withColumn("hashed", hashed).join(facts.withColumn("hashed", hashed), [key, "hashed"], how)
    return joined.drop("hashed")


def linked_to_least(pairs: DataFrame) -> DataFrame:
    """Link the neighbours of each node `u` to the least of them and `u` itself."""
    return join_hot(pairs, pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "u")


def are_stars(edges: DataFrame) -> bool:
    """Whether each node that links to a lesser one has no other link."""
    ends = edges.selectExpr("stack(2, u, 1, v, 0) AS (node, up)")
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > least").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the undirected edges (a, b), the least node that it can reach.

    Returns (node, component). Nodes may have any orderable type. Each step is
    checkpointed, so a lost executor costs no more than the step at hand.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    while not are_stars(edges):
        both = edges.selectExpr("stack(2, u, v, v, u) AS (u, v)")
        large = linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = linked_to_least(large.distinct())
        small = stars.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u != v")
        edges = small.distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
