"""Check that sketch estimates match exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from rinkledger.hockey.sketches import estimate_season_cardinalities
from rinkledger.plans import sales, shooting
from rinkledger.sales.sketches import frequent_publishers
from rinkledger.sources.parquet import read_table
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def test_cardinalities(spark, data_dir):
    shots = read_table(spark, data_dir, "shots").toPandas()
    estimates = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            shooting.approx_season_cardinalities(spark, data_dir)
        )
    }
    assert set(estimates) == {None, *shots.season}
    for season, (n_rows, *estimated_counts) in estimates.items():
        rows = shots if season is None else shots[shots.season == season]
        team_pairs = set(map(frozenset, zip(rows.homeTeamCode, rows.awayTeamCode)))
        distinct_values = [
            set(rows.shotID),
            set(zip(rows.season, rows.game_id)),
            frozenset.union(*team_pairs),
            team_pairs,
        ]
        assert n_rows == len(rows)
        assert estimated_counts == pytest.approx(
            [len(values) for values in distinct_values], rel=0.03
        )


def test_empty_input_returns_only_grand_total_row(spark, empty_dir):
    assert collect_sorted_rows(
        shooting.approx_season_cardinalities(spark, empty_dir)
    ) == [(None, 0, 0, 0, 0, 0)]


def test_duplicates_and_row_order_do_not_affect_estimates(spark, sample_dir):
    shots = read_table(spark, sample_dir, "shots").withColumn(
        "season", col("season") % 2
    )
    reshuffled = shots.union(shots.where("shotID % 3 = 0")).repartition(7)
    before, after = (
        collect_sorted_rows(estimate_season_cardinalities(df).drop("n_rows"))
        for df in (shots, reshuffled)
    )
    assert after == before


def test_time_quantiles(spark, data_dir):
    groups = run_sql(
        """SELECT season, event, list(time) AS times FROM shots
        WHERE time IS NOT NULL AND event IN ('SHOT', 'MISS', 'GOAL') GROUP BY ALL ORDER BY ALL""",
        data_dir,
    ).to_pylist()
    for group, row in zip(
        groups,
        collect_sorted_rows(shooting.approx_shot_time_quantiles(spark, data_dir)),
        strict=True,
    ):
        times = np.array(group["times"])
        assert row[:3] == (group["season"], group["event"], len(times))
        for quantile, estimate in zip([0.1, 0.5, 0.9, 0.99], row[3:]):
            assert estimate in times
            assert (
                (times < estimate).mean() - 0.005
                <= quantile
                <= (times <= estimate).mean() + 0.005
            )


def test_frequent_publishers(spark, data_dir):
    counts = (
        read_table(spark, data_dir, "game_sales").toPandas().Publisher.value_counts()
    )
    total = counts.sum()
    reported = collect_sorted_rows(sales.approx_frequent_publishers(spark, data_dir))
    names = {name for name, _, _ in reported}
    assert (
        set(counts[counts > 0.01 * total].index)
        <= names
        <= set(counts[counts >= 0.005 * total].index)
    )
    assert all(
        abs(estimate - counts[name]) <= 0.005 * total and n_rows == total
        for name, estimate, n_rows in reported
    )


def test_frequent_publishers_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large
):
    publisher_expr = "CASE WHEN id % 1000 < 11 THEN 'above' WHEN id % 1000 < 15 THEN 'below' ELSE string(id) END AS Publisher"
    records = spark.range(0, 300_000, numPartitions=5).selectExpr(publisher_expr)
    [(publisher, estimate, total)] = collect_sorted_rows(frequent_publishers(records))
    assert (publisher, total) == ("above", 300_000)
    assert estimate == pytest.approx(3300, abs=0.0025 * total)
