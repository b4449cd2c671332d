"""Connected components of graphs given as edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest one among them and the node itself.

    With `both_ways`, nodes look at all neighbours and move the larger ones; otherwise they look at
    smaller ones and move those and themselves.
    """
    near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        near = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = near.join(lowest, "a")
    if both_ways:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """The smallest node that each node of an undirected graph can reach: node, component.

    Large and small stars alternate until every component is one star, in a number of rounds that
    grows with the logarithm of its size, whatever its shape. Each round is checkpointed to the
    shared folder. Edges with a null end are left out; nodes without an edge to another aren't returned.
    """
    now = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        # Equal sums mean equal edges; the sum of hashes doesn't depend on order.
        found = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if found == before or not found["n"]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = found
        now = _stars(_stars(now, True), False).checkpoint()
