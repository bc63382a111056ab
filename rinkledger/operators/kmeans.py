"""K-Means for 2D points, fitting several values of k in the same passes.

The points are first aggregated onto a grid of bounded size, where many initializations can be tried cheaply.
Starting from the best one, Lloyd's algorithm needs only a few passes over the full data. Unlike separate
MLlib fits, each pass is shared by every k, and no cluster is left empty.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    inline,
    lit,
    percentile_approx,
)

from rinkledger.functions.numbers import clamp
from rinkledger.operators.tasks import runs_in_tasks

Point = tuple[float, float]

# Grid cells are smallest around the median and widen outwards; the grid is at most 257 by 257.
_CELLS_PER_SPREAD = 32
_OUTERMOST_CELL = 128
_STARTS = 10
_MAX_STEPS = 300
_LAYOUTS = "array<struct<k: int, xs: array<double>, ys: array<double>>>"


@dataclass(frozen=True)
class Cluster:
    """Statistics of the points assigned to `centre`: count, sum of squared distances, mean and bounding box."""

    centre: Point
    members: int
    cost: float
    mean: Point
    low: Point
    high: Point

    @property
    def divisible(self) -> bool:
        """Whether the cluster contains more than one distinct point and can be split."""
        return self.low != self.high

    def far_edge(self) -> Point:
        """Return the point on the bounding box that is farthest from the mean along a single axis."""
        x, y = self.mean
        edges = [
            (self.low[0], y),
            (self.high[0], y),
            (x, self.low[1]),
            (x, self.high[1]),
        ]
        return max(edges, key=lambda edge: math.dist(edge, self.mean))


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int], tolerance: float, seed: int = 0
) -> dict[int, list[Cluster]]:
    """Cluster finite points (`x`, `y`) for each k, until each centre is within `tolerance` of its cluster's mean.

    Each k gets k non-empty clusters, or one per distinct point if there are fewer. `points` is
    scanned several times, so materialize it first.
    """
    fitted: dict[int, list[Cluster]] = {k: [] for k in k_values}
    active_centres = _starting_centres(points, k_values, seed)
    for _ in range(_MAX_STEPS):
        if not active_centres:
            return fitted
        cluster_stats = _compute_cluster_stats(points, active_centres)
        active_centres = {}
        for k, clusters in cluster_stats.items():
            fitted[k] = clusters
            divisible = sorted(
                (c for c in clusters if c.divisible), key=lambda c: c.cost, reverse=True
            )
            new_centres = [
                cluster.far_edge() for cluster in divisible[: k - len(clusters)]
            ]
            if new_centres or any(
                math.dist(c.centre, c.mean) > tolerance for c in clusters
            ):
                active_centres[k] = [cluster.mean for cluster in clusters] + new_centres
    raise RuntimeError(
        f"K-Means did not settle in {_MAX_STEPS} steps for k in {sorted(active_centres)}"
    )


def with_nearest_centre(
    points: DataFrame, centres: Mapping[int, Sequence[Point]]
) -> DataFrame:
    """Return one row per point and k, with the nearest centre's index as `cluster` and its `squared_distance`."""
    # Pass the centres as a single literal, so the generated code is short and identical in every pass.
    centres_json = json.dumps(
        [
            {"k": k, "xs": [x for x, _ in coords], "ys": [y for _, y in coords]}
            for k, coords in centres.items()
        ]
    )
    indices = range(max(map(len, centres.values())))
    distances = ", ".join(
        f"pow(x - get(xs, {index}), 2) + pow(y - get(ys, {index}), 2)"
        for index in indices
    )
    return (
        points.select("*", inline(from_json(lit(centres_json), _LAYOUTS)))
        .withColumn("distances", expr(f"array({distances})"))
        .selectExpr(
            *points.columns,
            "k",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster",
            "array_min(distances) AS squared_distance",
        )
    )


def _compute_cluster_stats(
    points: DataFrame, centres: Mapping[int, Sequence[Point]]
) -> dict[int, list[Cluster]]:
    """Compute statistics of the non-empty clusters around the given centres, for every k in a single pass."""
    stats_df = (
        with_nearest_centre(points.select("x", "y"), centres)
        .groupBy("k", "cluster")
        .agg(
            count("*").alias("members"),
            F.sum("squared_distance").alias("cost"),
            expr("array(avg(x), avg(y)) AS mean"),
            expr("array(min(x), min(y)) AS low"),
            expr("array(max(x), max(y)) AS high"),
        )
    )
    clusters: dict[int, list[Cluster]] = {k: [] for k in centres}
    for row in sorted(stats_df.collect()):
        mean_and_bounds = map(tuple, (row.mean, row.low, row.high))
        clusters[row.k].append(
            Cluster(
                centres[row.k][row.cluster], row.members, row.cost, *mean_and_bounds
            )
        )
    return clusters


def _starting_centres(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> dict[int, list[Point]]:
    deciles = points.agg(
        *(percentile_approx(axis, [0.1, 0.5, 0.9], 1000).alias(axis) for axis in "xy")
    ).first()
    if deciles.x is None:
        return {}
    cells = points.groupBy(
        *(_grid_cell_index(axis, *deciles[axis]) for axis in "xy")
    ).agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("weight"))

    def select_best_centres(key: tuple, grid: pd.DataFrame) -> pd.DataFrame:
        grid = grid.sort_values(["cell_x", "cell_y"])
        positions = grid[["x", "y"]].to_numpy()
        weights = grid["weight"].to_numpy(float)
        rng = np.random.default_rng(seed)
        trials = (
            _cluster_cells(positions, weights, key[0], rng) for _ in range(_STARTS)
        )
        return pd.DataFrame(
            min(trials, key=lambda trial: trial[0])[1], columns=["x", "y"]
        ).assign(k=key[0])

    cells_by_k = cells.withColumn("k", explode(lit(list(k_values)))).groupBy("k")
    centres: dict[int, list[Point]] = {}
    for row in sorted(
        cells_by_k.applyInPandas(
            select_best_centres, "k int, x double, y double"
        ).collect()
    ):
        centres.setdefault(row.k, []).append((row.x, row.y))
    return centres


def _grid_cell_index(axis: str, low: float, median: float, high: float) -> Column:
    # Snap to powers of two, so that slightly different quantile estimates give the same grid.
    spread = 2.0 ** math.floor(math.log2((high - low) / 2 or 1))
    origin = spread * math.floor(median / spread + 0.5)
    cell_index = floor(asinh((col(axis) - origin) / spread) * _CELLS_PER_SPREAD)
    return clamp(cell_index, -_OUTERMOST_CELL, _OUTERMOST_CELL).alias(f"cell_{axis}")


@runs_in_tasks
def _cluster_cells(
    positions: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run one weighted k-means++ initialization and Lloyd's algorithm; return the cost and at most k centres."""

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return (positions[:, :1] - centres[:, 0]) ** 2 + (
            positions[:, 1:] - centres[:, 1]
        ) ** 2

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                random.choice(positions, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * compute_squared_distances(centres).min(axis=1)
    for _ in range(_MAX_STEPS):
        labels = compute_squared_distances(centres).argmin(axis=1)
        cluster_weights = np.bincount(labels, weights)
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in positions.T]
        )
        previous, centres = (
            centres,
            weighted_sums[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None],
        )
        if np.array_equal(previous, centres):
            break
    return float(weights @ compute_squared_distances(centres).min(axis=1)), centres
