"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwell.llm._shared import saved


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, or only larger
    neighbours."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("end")).select("end.*")
    sums = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return sums.filter("down > 1 or (down = 1 and up = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (columns u and v), the
    component being its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest one, then its smaller neighbours and itself do. Each
    step is one partially aggregated minimum and one join, so a node with very
    many neighbours is never gathered in one place.
    """
    edges = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least(both).withColumn("least", F.least("u", "least"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _least(large)
        moved = large.join(small, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u > v")
        edges = saved(moved.unionByName(small.select("u", F.col("least").alias("v"))).distinct(), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
