"""Connected components of links, found by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component for each node of ``links`` (columns a and b) that isn't the smallest of its component.

    component is the smallest node reachable. Nulls and links of a node to itself
    don't count. Every round points the larger neighbours of each node to its smallest one,
    then the smaller ones, too, so paths shrink by half at least; it ends when only stars
    are left: each node has either one smaller neighbour and no larger one, or only larger ones. Only minima and counts are gathered per node. They are written before they are joined to the links, as
    Spark can then split the join at a node with very many links (``spark.sql.adaptive.skewJoin.enabled``).
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    edges = written(links.where("a != b").select(*ends).distinct(), "links")
    while True:
        both = edges.select(F.col("node").alias("x"), F.col("component").alias("y")).unionByName(
            edges.select(F.col("component").alias("x"), F.col("node").alias("y")))
        nearest = written(both.groupBy("x").agg(
            F.least("x", F.min("y")).alias("m"), F.count_if(F.col("y") < F.col("x")).alias("smaller"), F.max("y").alias("largest")), "links")
        if not nearest.where("smaller > 1 OR (smaller = 1 AND largest > x)").take(1):
            return edges
        large = both.where("y > x").join(nearest.select("x", "m"), "x").select(F.col("y").alias("node"), F.col("m").alias("component"))
        least = large.groupBy("node").agg(F.min("component").alias("m"))
        small = large.join(least, "node").where("component != m").select(
            F.col("component").alias("node"), F.col("m").alias("component"))
        edges = written(small.unionByName(least.withColumnRenamed("m", "component")).distinct(), "links")
