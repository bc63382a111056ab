"""Connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr

from rinkledger.operators.joins import null_safe_join
from rinkledger.storage.workspace import materialize_as_parquet, materialize_measured


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each node with its `component`: the minimum node id reachable from it.

    Alternates large-star and small-star steps (Kiveris et al., 2014). Each step reconnects neighbours to the minimum
    node in their neighbourhood. The edge count never grows, and the number of steps is logarithmic in the path length.
    """
    nodes = edges.select(
        *by, explode(array("source", "target")).alias("node")
    ).distinct()
    canonical_edges = edges.selectExpr(
        *by, "greatest(source, target) AS high", "least(source, target) AS low"
    )
    current_edges = canonical_edges.filter("high > low")
    while True:
        by_node = current_edges.selectExpr(
            *by, "stack(2, high, low, low, high) AS (node, neighbour)"
        ).groupBy(*by, "node")
        # Converged when every node with a smaller neighbour has degree 1, i.e. each component is a star.
        node_stats, metrics = materialize_measured(
            by_node.agg(
                expr("least(node, min(neighbour)) AS lowest"),
                count("*").alias("degree"),
            ),
            unsettled=expr("count_if(lowest < node AND degree > 1)"),
        )
        if not metrics["unsettled"]:
            labelled = nodes.join(node_stats, [*by, "node"], "left")
            return labelled.selectExpr(
                *by, "node", "coalesce(lowest, node) AS component"
            )
        edges_with_min = null_safe_join(
            current_edges,
            node_stats.selectExpr(*by, "node AS low", "lowest"),
            [*by, "low"],
        )
        large_star = edges_with_min.selectExpr(*by, "high", "lowest AS low").distinct()
        # Parquet files give the planner accurate size statistics. A checkpoint would inherit its estimate,
        # which these self-joins square on every iteration until just computing it takes minutes.
        current_edges = materialize_as_parquet(_small_star(large_star, by))


def _small_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy(*by, "high").agg(F.min("low").alias("lowest"))
    edges_with_min = null_safe_join(edges, min_neighbours, [*by, "high"])
    return edges_with_min.selectExpr(
        *by, "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
