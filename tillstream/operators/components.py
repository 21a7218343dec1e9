"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than its diameter, and the edge count never increases.
Neighbours are reduced with aggregations and lookup joins, so a high-degree node's edges never land in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.aggregates import aggregate
from tillstream.operators.skew import join_lookup
from tillstream.storage import checkpoint_dataframe


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(edges, [F.col("high").alias("low")], least=F.min("low"))
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate(edges, ["high"], least=F.min("low"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        aggregate(endpoints, ["node"], unsettled=F.some("is_high") & (F.count("*") > 1))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each connected ``node`` with the minimum node of its ``component``. The minimum node itself is omitted."""
    canonical_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = checkpoint_dataframe(canonical_edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
