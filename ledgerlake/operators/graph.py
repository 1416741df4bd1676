"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round gives a node the smallest name among its neighbours and then the name of that
    node, so names travel twice as far every time. Only nodes with a new name tell their neighbours.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a is not null and b is not null")
    both = stored(both.distinct(), "edges")
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    names = stored(names.withColumn("new", F.lit(True)), "components")
    while not names.where("new").isEmpty():
        told = names.where("new").select(F.col("node").alias("b"), "component")
        near = both.join(told, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = names.join(near, "node", "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("name"))
        jump = names.select(F.col("node").alias("name"), F.col("component").alias("next"))
        names = stored(
            closer.join(jump, "name", "left").withColumn("component", F.least("name", "next"))
            .select("node", "component", (F.col("component") < F.col("old")).alias("new")), "components")
    return names.select("node", "component")
