"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long paths
shrink geometrically and the number of edges never grows. Both steps use a min aggregation and a
join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.operators.joins import skew_safe_join
from hemline.scratch import materialise_to_parquet


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of itself and its neighbours. Requires ``high`` > ``low``."""
    endpoints_df = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("smallest"), F.count("*").alias("degree")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either the minimum of its component or adjacent only to that minimum."""
    return (
        _aggregate_neighbourhoods(edges)
        .filter((F.col("smallest") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes_df = _aggregate_neighbourhoods(edges).select(
        F.col("node").alias("low"), "smallest"
    )
    return skew_safe_join(edges, min_nodes_df, ["low"], "inner").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes_df = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return skew_safe_join(edges, min_nodes_df, ["high"], "inner").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def connected_components(edges: DataFrame, node_col: str) -> DataFrame:
    """Label every node in ``edges`` with the minimum node of its connected component.

    ``edges`` must have columns ``high`` > ``low``. Returns ``node_col`` and ``component``.
    """
    edges = materialise_to_parquet(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise_to_parquet(_small_star(_large_star(edges)).distinct())
    return edges.select(
        F.explode(F.array("high", "low")).alias(node_col),
        F.col("low").alias("component"),
    ).distinct()


def group_by_shared_links(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Group nodes that share a link, directly or transitively.

    Returns ``node_col`` and ``component``, the group's minimum node, for groups of two or more.
    Each node is connected only to the minimum node of its link, so n nodes need n - 1 edges.
    """
    pairs_df = memberships.select(node_col, link_col).dropna().distinct()
    link_stats_df = pairs_df.groupBy(link_col).agg(
        F.min(node_col).alias("low"), F.count("*").alias("size")
    )
    edges_df = skew_safe_join(
        pairs_df, link_stats_df.filter(F.col("size") > 1), [link_col], "inner"
    )
    return connected_components(
        edges_df.select(F.col(node_col).alias("high"), "low").filter("high > low"),
        node_col,
    )
