"""K-Means clustering of buildings by location."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sqrt

from rinkledger.functions.numbers import finite_or_null
from rinkledger.operators.kmeans import Cluster, fit_kmeans, with_nearest_centre
from rinkledger.storage.workspace import materialize

# Convergence tolerance: the maximum distance between a cluster centre and the mean position of its buildings.
TOLERANCE_KM = 0.5
_CLUSTERS_SCHEMA = (
    "k int, cluster int, centre_east double, centre_north double,"
    " members bigint, cost double, score double, chosen boolean"
)


def get_geolocated_buildings(buildings: DataFrame) -> DataFrame:
    """Return distinct buildings with valid coordinates as `x` and `y`. (0, 0) is treated as missing."""
    positions = buildings.select(
        "building_id",
        finite_or_null("east_km").alias("x"),
        finite_or_null("north_km").alias("y"),
    )
    return positions.dropna().filter("x <> 0 OR y <> 0").distinct()


def cluster_buildings(buildings: DataFrame, k: int = 7) -> DataFrame:
    """Return each geolocated building with its cluster, the cluster centre and its distance to that centre."""
    points = materialize(get_geolocated_buildings(buildings))
    centres = [
        cluster.centre for cluster in fit_kmeans(points, [k], TOLERANCE_KM)[k]
    ] or [(0.0, 0.0)]
    east, north = (lit(list(axis)) for axis in zip(*centres))
    cluster = col("cluster")
    return with_nearest_centre(points, {k: centres}).select(
        "building_id",
        col("x").alias("east_km"),
        col("y").alias("north_km"),
        cluster,
        east[cluster].alias("centre_east"),
        north[cluster].alias("centre_north"),
        sqrt("squared_distance").alias("distance_km"),
    )


def compare_cluster_counts(
    buildings: DataFrame, min_k: int = 2, max_k: int = 10
) -> DataFrame:
    """Return the clusters for each k below the number of distinct positions, flagging the best `score` as `chosen`."""
    if min_k < 2:
        raise ValueError("partitions are compared from 2 clusters up")
    k_values = range(min_k, max_k + 1)
    fits = fit_kmeans(
        materialize(get_geolocated_buildings(buildings).select("x", "y")),
        [1, *k_values],
        TOLERANCE_KM,
    )
    scores = {
        k: calinski_harabasz_score(fits[k], fits[1][0])
        for k in k_values
        if any(c.divisible for c in fits[k])
    }
    best_k = max(scores, key=scores.get, default=None)
    rows = [
        (
            k,
            cluster_id,
            *cluster.centre,
            cluster.members,
            cluster.cost,
            score,
            k == best_k,
        )
        for k, score in scores.items()
        for cluster_id, cluster in enumerate(fits[k])
    ]
    return buildings.sparkSession.createDataFrame(rows, _CLUSTERS_SCHEMA)


def calinski_harabasz_score(clusters: Sequence[Cluster], overall: Cluster) -> float:
    """Return the ratio of between-cluster to within-cluster dispersion, each divided by its degrees of freedom."""
    k = len(clusters)
    inertia = sum(cluster.cost for cluster in clusters)
    return (
        (overall.cost - inertia) / (k - 1) / (inertia / (overall.members - k))
        if inertia
        else math.inf
    )
