"""Connected components of a large graph by alternating stars (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import keep_last, stored


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent at most and no parent has a parent."""
    ends = edges.select(F.col("node"), F.col("parent")).unionByName(
        edges.select(F.col("parent").alias("node"), F.lit(None).cast("bigint").alias("parent"))
    )
    seen = ends.groupBy("node").agg(
        F.min("parent").alias("low"), F.max("parent").alias("high"), F.max(F.col("parent").isNull()).alias("above")
    )
    return seen.where((F.col("low") != F.col("high")) | (F.col("above") & F.col("low").isNotNull())).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its parent, or to the parent if all others are larger.

    The smallest neighbours are written out first: a join of two plain tables can be split where a
    third of all nodes have the same parent, or sends the smaller one to every task.
    """
    low = stored(edges.groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("low")), "components/lowest")
    return edges.join(low, "parent", "left").select("node", F.coalesce("low", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    low = edges.groupBy("node").agg(F.min("parent").alias("low"))
    moved = edges.join(low, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return moved.unionByName(low.withColumnRenamed("low", "parent")).where("node != parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, parent)`` for every node but the smallest of each component, which is the parent.

    ``edges`` has the bigint columns ``node`` and ``parent``, in any direction and with repeats.
    Each round is a few joins and groupings, written out before the next one starts; stars of any
    size stay spread over the tasks. An empty graph gives an empty result.
    """
    edges = edges.where("node != parent").select(
        F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent")
    )
    with keep_last(edges.sparkSession):
        edges = stored(edges.distinct(), "components")
        while not _is_forest_of_stars(edges):
            edges = stored(_small_star(_large_star(edges)), "components")
    return edges
