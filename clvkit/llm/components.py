"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.llm.storage import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    ``edges`` has columns ``node`` and ``root``, long, in either order.  Each
    step links the neighbours of a node to the smallest of them, then every node
    to its neighbour's smallest; long chains shrink geometrically.
    """
    edges = settled(
        edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        .where("node != root").distinct(), "edges",
    )
    while True:
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"), F.count(F.lit(1)).alias("ways"))
        onward = lowest.select(F.col("node").alias("root"), F.col("low").alias("next"))
        if edges.join(onward, "root", "left_semi").isEmpty() and lowest.where("ways > 1").isEmpty():
            return edges
        near = edges.join(lowest, "node")
        linked = near.select("node", F.col("low").alias("root")).union(
            near.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        edges = settled(
            linked.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            .union(linked.join(onward, "root").select(F.col("root").alias("node"), F.col("next").alias("root")))
            .where("node != root").distinct(), "edges",
        )
