"""Tests for the generic operators against brute-force results, on skewed data where one key has half the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rinkledger.operators import sequences
from rinkledger.operators.copies import deduplicate_with_counts
from rinkledger.operators.joins import broadcast_if_small, null_safe_join
from rinkledger.operators.ranking import with_rank
from rinkledger.operators.sequences import (
    with_lookback_columns,
    with_prefix_sums,
    with_previous_row,
)
from rinkledger.operators.totals import subtract_totals
from tests.support import executed_plan, collect_sorted_rows

_rng = random.Random(7)
SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", None]
ROWS = [
    (n, _rng.choice(SKEWED_KEYS), _rng.randrange(-20, 60), _rng.randrange(5))
    for n in range(400)
]


@pytest.fixture
def rows(spark, as_if_large):
    return spark.createDataFrame(ROWS, "id long, key string, step int, amount int")


def test_prefix_sums_exclude_current_row_and_ties(rows):
    def brute_force(key, step):
        preceding_amounts = [
            amount
            for _, other_key, other_step, amount in ROWS
            if other_key == key and other_step < step
        ]
        return len(preceding_amounts), sum(preceding_amounts)

    result_df = with_prefix_sums(rows, ["key"], ["step"], n=lit(1), total=col("amount"))
    assert collect_sorted_rows(result_df, "id", "n", "total") == [
        (n, *brute_force(key, step)) for n, key, step, _ in ROWS
    ]


@pytest.mark.parametrize("slice_width", [2, 7, 1000])
def test_lookback_window_spans_slice_boundaries(rows, slice_width):
    def build_rolling_sum(window):
        return {"recent": F.sum("amount").over(window.rangeBetween(-5, 0))}

    def brute_force(key, step):
        return sum(
            amount
            for _, other_key, other_step, amount in ROWS
            if other_key == key and step - 5 <= other_step <= step
        )

    result_df = with_lookback_columns(
        rows, ["key"], ["step"], build_rolling_sum, reach=5, slice_width=slice_width
    )
    assert collect_sorted_rows(result_df, "id", "recent") == [
        (n, brute_force(key, step)) for n, key, step, _ in ROWS
    ]


@pytest.mark.parametrize("crowd", [0, 60, 10**6])
def test_previous_row_is_found_in_skewed_and_sparse_slices(
    spark, as_if_large, monkeypatch, crowd
):
    monkeypatch.setattr(sequences, "CROWD", crowd)
    distinct_rows = [
        (n * 50_000, key, [step, step, 13, None][n % 4]) for n, key, step, _ in ROWS
    ]
    input_df = spark.createDataFrame(
        distinct_rows + distinct_rows[::7] + distinct_rows[:4] * 70,
        "id long, key string, step int",
    )

    def brute_force(row_id, key, step):
        sort_keys = [
            (other_step, other_id)
            for other_id, other_key, other_step in distinct_rows
            if other_key == key and None not in (other_step, step)
        ]
        return max(
            (
                sort_key
                for sort_key in sort_keys
                if (step - 3, 0) <= sort_key < (step, row_id)
            ),
            default=(None, None),
        )[1]

    result_df = with_previous_row(
        input_df, ["key"], "step", "id", [], reach=3, slice_width=7
    )
    previous_ids_df = result_df.selectExpr(
        "id", "if(step - previous_step <= 3, previous_id, NULL)"
    )
    assert collect_sorted_rows(previous_ids_df) == [
        (row[0], brute_force(*row)) for row in distinct_rows
    ]


def test_rank_is_one_plus_count_of_strictly_greater_rows(rows):
    def brute_force(key, step, amount):
        return 1 + sum(
            other_key == key and (other_amount, other_step) > (amount, step)
            for _, other_key, other_step, other_amount in ROWS
        )

    result_df = with_rank(rows, ["key"], "amount", ["step"])
    assert collect_sorted_rows(result_df, "id", "position") == [
        (n, brute_force(*rest)) for n, *rest in ROWS
    ]


def test_skewed_join_key_is_split_across_tasks(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )
    joined_df = null_safe_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined_df)
    assert joined_df.count() == 30_000


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("1m", True), ("10KB", False), ("-1", False)]
)
def test_broadcasts_only_if_string_data_fits_threshold(
    spark, configure, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    wide_rows_df = broadcast_if_small(
        spark.range(10).selectExpr("id", "repeat('x', 5000 + id) AS text")
    )
    assert (
        "broadcast" in wide_rows_df._jdf.queryExecution().analyzed().toString()
    ) == broadcast


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplicates_with_and_without_broadcast(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    ids = [
        *range(-130, 130),
        -64,
        -1,
        63,
        63,
        2**63 - 1,
        2**63 - 1,
        -(2**63),
        10**15,
        *[7] * 200,
    ]
    input_df = spark.createDataFrame(
        [(n, None if n % 2 else "even") for n in ids], "id long, label string"
    )
    assert collect_sorted_rows(
        deduplicate_with_counts(input_df, "id"), "id", "copies"
    ) == sorted(Counter(ids).items())


def test_subtract_totals_treats_missing_keys_as_zero(spark):
    left_df = spark.createDataFrame([("a", 5), (None, 2)], "key string, n long")
    right_df = spark.createDataFrame([("b", 1), (None, 2)], "key string, n long")
    assert collect_sorted_rows(subtract_totals(left_df, right_df, ["key"])) == [
        (None, 0),
        ("a", 5),
        ("b", -1),
    ]
