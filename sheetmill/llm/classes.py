"""Assign IDs to the connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.graph import connected_components
from sheetmill.operators.relational import join_skewed


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``doc_id`` with ``component_id``, the minimum ``doc_id`` in its connected component."""
    nodes_with_roots = with_roots(nodes, connected_components(edges))
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(nodes_with_roots.drop("doc_id"), component_ids, ["root"]).drop(
        "root"
    )


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``, defaulting to the node itself if it has no match in ``roots``."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def flag_label_outliers(df: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Add a boolean ``strays`` column that flags rows whose label differs from the mode of their group.

    Any pair with different labels includes an outlier, so pair generation only needs to start from flagged rows.
    """
    label_counts = df.groupBy(group_col, label_col).count()
    modes = label_counts.groupBy(group_col).agg(
        F.max(F.struct("count", label_col))[label_col].alias("commonest")
    )
    return join_skewed(df, modes, [group_col]).withColumn(
        "strays", F.col(label_col) != F.col("commonest")
    )
