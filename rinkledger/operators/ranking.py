"""Top-N selection and ranking within groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from rinkledger.operators.joins import null_safe_join


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, ordered by `order_by`.

    Spark pushes the limit on a ranking window below the shuffle, so each task emits one row per
    group regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_number", row_number).filter("_number = 1").drop("_number")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the top `n` rows of each group, including ties, with their rank as `position`.

    As in `first_per_group`, only each task's local top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", rank).filter(col("position") <= n)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    tie_breakers: Sequence[str] = (),
    rank_col: str = "position",
) -> DataFrame:
    """Add each row's descending rank within its group: 1 plus the number of rows strictly ahead of it.

    Ranks are computed on a histogram and joined back. `count_col` must hold non-negative integers.
    If they sum to T, they take at most sqrt(2T) + 1 distinct values, which bounds how much one
    task sorts. `df` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    histogram_key = [*group_cols, count_col, *tie_breakers]
    histogram = df.groupBy(*histogram_key).agg(count("*").alias("_rows"))
    by_count = histogram.groupBy(*group_cols, count_col).agg(
        F.sum("_rows").alias("_rows")
    )
    ranks = by_count.select(
        *group_cols,
        count_col,
        (_count_preceding_rows(group_cols, [count_col]) + 1).alias(rank_col),
    )
    if tie_breakers:
        final_rank = col(rank_col) + _count_preceding_rows(
            [*group_cols, count_col], tie_breakers
        )
        ranks = null_safe_join(histogram, ranks, [*group_cols, count_col]).select(
            *histogram_key, final_rank.alias(rank_col)
        )
    return null_safe_join(df, ranks, histogram_key)


def _count_preceding_rows(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*map(desc, order_cols))
    return F.sum("_rows").over(window) - col("_rows")
