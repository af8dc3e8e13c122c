"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup


def _stars(edges: DataFrame) -> DataFrame:
    """Hang every node's neighbours, and the node, on the smallest node among them."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centres = both.groupBy("a").agg(F.least("a", F.min("b")).alias("centre"))
    hung = lookup(both, centres, ["a"]).select("b", "centre").unionAll(centres.select(F.col("a").alias("b"), "centre"))
    return hung.filter("b > centre").select(F.col("centre").alias("a"), "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component being its smallest node.

    Each round shrinks paths to the smallest node by a constant factor and is saved, so chains of any length end
    after a number of rounds that grows with their logarithm.  Neighbour lists are never gathered.
    """
    edges, count = runtime.save_counted(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while count:
        hung, left = runtime.save_counted(_stars(edges))
        # Once nothing moves, every node hangs on its component's smallest node alone.
        same = left == count and hung.join(edges, ["a", "b"], "left_anti").isEmpty()
        edges, count = hung, left
        if same:
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
