"""Tests for K-Means invariants rather than exact assignments, since many clusterings are equally valid."""

import numpy as np
import pytest

from rinkledger.models.buildings import cluster_buildings, compare_cluster_counts
from rinkledger.operators import kmeans
from rinkledger.plans import learning
from tests.support import make_df, collect_sorted_rows, run_sql

LOCATED_BUILDINGS_SQL = """
SELECT DISTINCT building_id, east_km, north_km FROM buildings
WHERE isfinite(east_km) AND isfinite(north_km) AND (east_km <> 0 OR north_km <> 0) ORDER BY building_id"""


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def make_buildings_df(spark, coordinates):
    rows = [
        {"building_id": building_id, "east_km": x, "north_km": y}
        for building_id, (x, y) in enumerate(coordinates)
    ]
    return make_df(spark, "buildings", rows)


def test_buildings_are_assigned_to_nearest_of_seven_converged_centroids(
    spark, data_dir
):
    buildings_pdf = run_sql(LOCATED_BUILDINGS_SQL, data_dir).to_pandas()
    assignments_pdf = (
        learning.building_clusters(spark, data_dir)
        .toPandas()
        .sort_values("building_id", ignore_index=True)
    )
    assert assignments_pdf[buildings_pdf.columns].equals(buildings_pdf)

    points = buildings_pdf[["east_km", "north_km"]].to_numpy()
    centroids_pdf = (
        assignments_pdf[["cluster", "centre_east", "centre_north"]]
        .drop_duplicates()
        .set_index("cluster")
        .sort_index()
    )
    assert list(centroids_pdf.index) == list(range(7))
    sq_distances = squared_distances(points, centroids_pdf.to_numpy())
    assert (sq_distances.argmin(axis=1) == assignments_pdf.cluster).all()
    assert assignments_pdf.distance_km.to_numpy() == pytest.approx(
        np.sqrt(sq_distances.min(axis=1))
    )
    means = (
        assignments_pdf.groupby("cluster")[["east_km", "north_km"]].mean().to_numpy()
    )
    assert np.linalg.norm(means - centroids_pdf.to_numpy(), axis=1).max() <= 1
    assert (assignments_pdf.distance_km**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_cluster_counts_are_scored_and_best_k_is_selected(spark, data_dir):
    points = (
        run_sql(LOCATED_BUILDINGS_SQL, data_dir)
        .to_pandas()[["east_km", "north_km"]]
        .to_numpy()
    )
    total_ss = ((points - points.mean(axis=0)) ** 2).sum()
    result_pdf = (
        learning.building_cluster_count(spark, data_dir)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert list(zip(result_pdf.k, result_pdf.cluster)) == [
        (k, cluster) for k in range(2, 11) for cluster in range(k)
    ]
    assert (result_pdf.chosen == (result_pdf.score == result_pdf.score.max())).all()
    for k, clusters_pdf in result_pdf.groupby("k"):
        centroids = clusters_pdf[["centre_east", "centre_north"]].to_numpy()
        sq_distances = squared_distances(points, centroids)
        labels, within_ss = sq_distances.argmin(axis=1), sq_distances.min(axis=1).sum()
        assert list(clusters_pdf.members) == list(np.bincount(labels))
        assert list(clusters_pdf.cost) == pytest.approx(
            np.bincount(labels, sq_distances.min(axis=1))
        )
        assert all(
            np.linalg.norm(points[labels == n].mean(axis=0) - centroids[n]) <= 1
            for n in range(k)
        )
        assert within_ss <= 1.8 * total_ss / k
        assert list(clusters_pdf.score) == pytest.approx(
            [(total_ss - within_ss) / (k - 1) / (within_ss / (len(points) - k))] * k
        )


def test_cluster_count_is_limited_by_distinct_points(spark):
    buildings_df = make_buildings_df(
        spark, [(0.1, 0.7), (0.1001, 0.7), (300.0, 5.0), (9e6, 9e6)] * 7
    )
    assignments = collect_sorted_rows(
        cluster_buildings(buildings_df).select("east_km", "cluster").distinct()
    )
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]
    assert collect_sorted_rows(
        compare_cluster_counts(buildings_df).select("k").distinct()
    ) == [(2,), (3,)]


def test_clustering_converges_with_extreme_outliers_and_duplicate_points(spark):
    random_points = np.random.default_rng(2).uniform(1, 900, size=(60, 2)).tolist()
    assignments_pdf = cluster_buildings(
        make_buildings_df(
            spark, [(40.0, 40.0)] * 900 + random_points + [(1e9, 1e9), (-1e12, 5.0)]
        )
    ).toPandas()
    means = (
        assignments_pdf.groupby("cluster")[
            ["east_km", "north_km", "centre_east", "centre_north"]
        ]
        .mean()
        .to_numpy()
    )
    assert (
        len(means) == 7
        and np.linalg.norm(means[:, :2] - means[:, 2:], axis=1).max() <= 1
    )
    assert assignments_pdf.distance_km.max() < 900


def test_identical_points_form_single_cluster(spark):
    buildings_df = make_buildings_df(spark, [(5.0, 5.0)] * 3)
    assert (
        collect_sorted_rows(cluster_buildings(buildings_df), "cluster", "distance_km")
        == [(0, 0.0)] * 3
    )
    assert collect_sorted_rows(compare_cluster_counts(buildings_df)) == []


def test_kmeans_recovers_from_empty_initial_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans,
        "_starting_centres",
        lambda *_: {3: [(0.0, 0.0), (1e6, 1e6), (2e6, 2e6)]},
    )
    points_df = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 1.0), (50.0, 0.0), (0.0, 90.0)], "x double, y double"
    )
    clusters = kmeans.fit_kmeans(points_df, [3], tolerance=1e-9)[3]
    assert sorted(cluster.centre for cluster in clusters) == [
        (0.0, 0.5),
        (0.0, 90.0),
        (50.0, 0.0),
    ]
