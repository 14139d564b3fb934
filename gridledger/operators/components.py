"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in a logarithmic number of steps even on a long chain, and never increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.joins import join_null_safe
from gridledger.sources.scratch import release_staged_tables, stage


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """For each node, return the minimum of it and its neighbours, and flag roots and leaves."""
    adjacency_df = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    lower_count_sql = "count_if(other < node)"
    higher_count_sql = "count_if(other > node)"
    return adjacency_df.groupBy("node").agg(
        F.expr("least(node, min(other)) AS least"),
        F.expr(
            f"{lower_count_sql} = 0 OR ({lower_count_sql} = 1 AND {higher_count_sql} = 0) AS is_settled"
        ),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = nodes.selectExpr("node AS low", "least")
    return edges.join(min_neighbour_df, "low").selectExpr("high", "least AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = join_null_safe(edges, min_neighbour_df, ["high"])
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by its minimum node.

    The minimum node of each component is omitted from the result.
    """
    oriented_df = input_edges.select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    ).toDF("high", "low")
    edges = stage(oriented_df.where("high <> low").distinct())
    while True:
        nodes = stage(_summarise_neighbourhoods(edges))
        if nodes.where("NOT is_settled").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
        previous_edges = edges
        edges = stage(_small_star(_large_star(edges, nodes)))
        release_staged_tables(previous_edges, nodes)
