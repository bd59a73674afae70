"""Compute the connected components of an edge list by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from salescurve.llm.tables import Workspace, broadcast_if_small


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    `edges` must be materialized, with `high` > `low`. Each iteration attaches a node to its
    smallest neighbour's smallest neighbour, and connects its other neighbours to its smallest
    neighbour. The edge count never grows, and path lengths halve with every iteration.
    """
    while True:
        parents = workspace.store(
            edges.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent"), count("*").alias("links")
            )
        )
        parent_lookup = broadcast_if_small(parents)
        high_parents = parent_lookup.select(
            col("node").alias("high"), "parent", "links"
        )
        low_parents = parent_lookup.select(
            col("node").alias("low"), col("parent").alias("above")
        )
        joined = edges.join(high_parents, "high").join(low_parents, "low", "left")
        if joined.where((col("links") > 1) | col("above").isNotNull()).isEmpty():
            return edges
        is_parent_edge = col("low") == col("parent")
        updated_edges = joined.select(
            when(is_parent_edge, col("high")).otherwise(col("low")).alias("high"),
            when(is_parent_edge, coalesce("above", "low"))
            .otherwise(col("parent"))
            .alias("low"),
        )
        edges = workspace.store(updated_edges.distinct())
