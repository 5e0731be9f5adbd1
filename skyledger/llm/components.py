"""Connected components of an edge table, by alternating stars on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.staging import staged


def _star(links: DataFrame, keep) -> DataFrame:
    """Connect the neighbours of each node for which `keep` holds to the least node around it."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return links.join(least, "u").where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of edges (a, b); a component is named by its least node.

    Rounds of large and small stars turn every component into one star around its least
    node; the number of rounds grows with the logarithm of the longest path. Each
    round's edges are written to the shared folder.
    """
    edges = staged(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _star(both, F.col("v") > F.col("u")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
        following = staged(spark, small.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
        # A star around least nodes: no node has two edges down, and no node is both ends.
        state = following.agg(F.count("*"), F.countDistinct("a")).first()
        if state[0] == state[1] and following.select("b").distinct().join(following.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            stars = following
            break
        edges = following
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
