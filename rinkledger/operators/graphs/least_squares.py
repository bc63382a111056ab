"""Regularized least-squares fit of node values to the differences observed along edges.

The optimal values x solve (L + I) x = b, where L is the combined Laplacian of all graphs and b sums the observed
differences per node. The solver is the Chronopoulos and Gear (1989) variant of conjugate gradients with a Jacobi
preconditioner, which computes all inner products in one pass per iteration. The rows of the inverse of L + I sum to 1,
so the error in each value is bounded by the largest absolute residual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rinkledger.operators.graphs import MAX_ITERATIONS, ConvergenceError
from rinkledger.operators.graphs.flows import flows_along
from rinkledger.storage.workspace import materialize_measured


def fit_differences(
    edges: DataFrame, by: Sequence[str] = (), tolerance: float = 1e-6
) -> DataFrame:
    """Fit each node's `value` by minimising the sum of squared errors plus an L2 penalty on the values.

    An edge represents `weight` observations of source minus target that sum to `difference`, and
    must be given in both directions. Every fitted value is within `tolerance` of the optimum.
    """
    key = [*by, "node"]
    nodes = edges.groupBy(*by, col("source").alias("node")).agg(
        (F.sum("weight") + 1.0).alias("diagonal"),
        F.sum("difference").cast("double").alias("residual"),
    )
    state = nodes.withColumns(
        {name: lit(0.0) for name in ("value", "direction", "image")}
    )
    # Initializing to infinity makes beta zero in the first iteration.
    gamma = alpha = float("inf")
    with flows_along(edges, by) as propagate:
        for _ in range(MAX_ITERATIONS):
            state = state.withColumn("scaled", expr("residual / diagonal"))
            # A broadcast join would collect every node to the driver in every iteration.
            state = state.join(propagate(state, col("scaled")).hint("merge"), key)
            state, metrics = materialize_measured(
                state.withColumn("scaled_image", expr("diagonal * scaled - received")),
                worst=expr("coalesce(max(abs(residual)), 0)"),
                energy=expr("sum(residual * scaled)"),
                curvature=expr("sum(scaled_image * scaled)"),
            )
            if metrics["worst"] <= tolerance:
                return state.select(*key, "value")
            beta, gamma = metrics["energy"] / gamma, metrics["energy"]
            alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
            state = state.select(
                *key, "diagonal", *_conjugate_gradient_step(beta, alpha)
            )
    raise ConvergenceError("conjugate gradients")


def _conjugate_gradient_step(beta: float, alpha: float) -> list[Column]:
    direction = col("scaled") + beta * col("direction")
    matrix_times_direction = col("scaled_image") + beta * col("image")
    return [
        (col("value") + alpha * direction).alias("value"),
        (col("residual") - alpha * matrix_times_direction).alias("residual"),
        direction.alias("direction"),
        matrix_times_direction.alias("image"),
    ]
