"""Weighted PageRank.

Redistributing the scores of dangling nodes uniformly only rescales a graph's scores, so the iteration drops that mass
and normalizes each graph once at the end. An iteration then needs no graph total, and several fit into one query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from rinkledger.operators.graphs import MAX_ITERATIONS, ConvergenceError
from rinkledger.operators.graphs.flows import flows_along
from rinkledger.operators.joins import null_safe_join
from rinkledger.storage.workspace import materialize_as_parquet

_CHECKPOINT_INTERVAL = 6


def pagerank(
    edges: DataFrame, by: Sequence[str], damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's PageRank `score`, normalized to sum to 1 per graph.

    A node distributes its score in proportion to the `weight` of its outgoing edges, or uniformly to all nodes if
    none has positive weight. Stops when no score's relative change per iteration exceeds `tolerance`.
    """
    key = [*by, "node"]
    nodes = edges.select(
        *by, explode(array("source", "target")).alias("node")
    ).distinct()
    scores = materialize_as_parquet(nodes.withColumn("score", lit(1.0)))
    positive_edges = edges.filter("weight > 0")
    out_weights = positive_edges.groupBy(*by, "source").agg(
        F.sum("weight").alias("outflow")
    )
    edges_with_totals = null_safe_join(positive_edges, out_weights, [*by, "source"])
    transitions = edges_with_totals.selectExpr(
        *by, "source", "target", "weight / outflow AS weight"
    )
    # Zero-weight self-loops keep every node in each iteration's result.
    self_loops = scores.selectExpr(
        *by, "node AS source", "node AS target", "0D AS weight"
    )
    with flows_along(
        materialize_as_parquet(transitions.union(self_loops)), by
    ) as propagate:
        for _ in range(0, MAX_ITERATIONS, _CHECKPOINT_INTERVAL):
            previous = scores.withColumnRenamed("score", "previous")
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = propagate(scores, col("score")).withColumn(
                    "score", 1 - damping + damping * col("received")
                )
            scores = materialize_as_parquet(scores.drop("received"))
            exceeds_tolerance = (
                expr("abs(previous / score - 1)") > _CHECKPOINT_INTERVAL * tolerance
            )
            if scores.join(previous, key).filter(exceeds_tolerance).isEmpty():
                totals = scores.groupBy(*by).agg(F.sum("score").alias("total"))
                return null_safe_join(scores, totals, by).selectExpr(
                    *key, "score / total AS score"
                )
    raise ConvergenceError("PageRank")
