"""Connected components of links between nodes of any type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.sinks.writers import materialise


def components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of links (a, b); component is the smallest node reachable.

    Each pass hangs every node's larger neighbours, and then its smaller ones, below the smallest
    neighbour, until nothing changes. Passes grow with the logarithm of the longest path. The
    smallest neighbour comes from an aggregate, never from gathering a node's neighbours. Links with
    a null end are ignored, and a node that is linked with nothing but itself has no row.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    links = materialise(links.select("a", "b").where("a <> b"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = smallest(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        links = materialise(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    component = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    # The smallest node of a component is never the larger end of a link.
    return component.union(component.select(F.col("component").alias("node"), "component").distinct())
