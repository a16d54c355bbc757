"""Connected components of a graph held in a DataFrame, by alternating large-star and small-star steps.

Each step is one shuffle and keeps at most the edges there were.  A node with
any number of neighbours only needs their minimum, which Spark combines before
the shuffle, so a hub node never gathers its neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``large``: link each node's larger neighbours to its smallest; else link its smaller ones."""
    ends = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if large:
        ends = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = ends.join(least, "u")
    if large:
        linked = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Edges may repeat, run either way or join a node to itself; such a loop
    alone puts no node in the result.  Null ends are ignored.  Every round is
    written under ``folder`` (shared storage), so a lost executor costs one
    round at most.  Rounds stop when the edges stay the same; their number
    grows with the logarithm of the graph's diameter.
    """
    spark = edges.sparkSession
    edges.select("a", "b").where("a <> b").distinct().write.parquet(f"{folder}/edges-0")
    state, turn = None, 0
    while True:
        now = spark.read.parquet(f"{folder}/edges-{turn}")
        count, total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == state or not count:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = count, total
        turn += 1
        _star(_star(now, large=True), large=False).write.parquet(f"{folder}/edges-{turn}")
