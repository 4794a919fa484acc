"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.session import write_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node of ``edges (a, b)``; a component is named by its smallest id.

    Alternates two steps until every component is a star around its smallest id:
    every node ties its larger neighbours to the smallest node it knows, then
    ties itself and its smaller neighbours to it.  A chain shrinks by a constant
    factor each time, so the number of rounds grows with the logarithm of its
    length.  Only minima are gathered per node.  They are written before they are
    joined, which lets Spark split a node with many neighbours.
    """
    edges = write_stage(edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "edges")
    while True:
        ties = write_stage(edges.groupBy("high").agg(F.min("low").alias("least"), F.max("low").alias("most")), "ties")
        if ties.where("least < most").isEmpty() and ties.join(ties.select(F.col("least").alias("high")), "high", "left_semi").isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = write_stage(both.groupBy("high").agg(F.min("low").alias("least")), "smallest-neighbours")
        large = write_stage(both.join(smallest, "high").where("low > high").select(
            F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct(), "larger-neighbours")
        smallest = write_stage(large.groupBy("high").agg(F.min("low").alias("least")), "smallest-neighbours")
        small = large.join(smallest, "high")
        edges = write_stage(
            small.select("high", F.col("least").alias("low"))
            .unionByName(small.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct(), "edges")
    stars = ties.select(F.col("high").alias("id"), F.col("least").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
