"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours, and itself, on its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.where("a != least")))


def _smaller_stars(edges: DataFrame) -> DataFrame:
    """Hang each node's smaller neighbours, and itself, on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one node only, and that one on none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).union(
        edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least")).where(
        "above > 1 OR (above = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (two columns of ids): node, component.

    The component is its smallest node.  The two star steps alternate until
    only stars are left, which takes a number of rounds logarithmic in the number
    of nodes; each round is written to the shared folder.
    """
    first, second = edges.columns
    a, b = F.col(first), F.col(second)
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "edges")
    while not _are_stars(edges):
        edges = stored(_smaller_stars(_stars(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
