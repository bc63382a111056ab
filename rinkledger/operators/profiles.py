"""Exact column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rinkledger.storage.workspace import (
    materialize,
    small_shuffle_settings,
    small_split_settings,
    using_settings,
)

VALUES_PER_TASK = 8_000_000


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute row, null and distinct counts, min, max and mode for each value of `by` and each other column.

    Columns must be strings or integers. Values are compared in their own type and reported as strings. Ties for the
    mode go to the smallest value. Each column is scanned once, and its values are pre-aggregated before the shuffle.
    A task holds one counter per distinct value, so the task count scales with the table to keep task size bounded.
    """
    dtypes = {
        name: "string" if dtype == "string" else "bigint"
        for name, dtype in df.dtypes
        if name != by
    }
    cols_by_type = {
        dtype: [name for name in dtypes if dtypes[name] == dtype]
        for dtype in dtypes.values()
    }
    profile = reduce(
        DataFrame.union,
        (
            _profile_columns_of_type(df, by, names, dtype)
            for dtype, names in cols_by_type.items()
        ),
    )
    spark = df.sparkSession
    with using_settings(spark, small_split_settings(spark)):
        with using_settings(
            spark,
            small_shuffle_settings(
                spark, df.count() * len(dtypes) // VALUES_PER_TASK + 1
            ),
        ):
            return materialize(profile)


def _profile_columns_of_type(
    df: DataFrame, by: str, names: Sequence[str], kind: str
) -> DataFrame:
    unpivoted = df.select(by, *(col(name).cast(kind) for name in names)).unpivot(
        by, names, "column_name", "value"
    )
    value_counts = unpivoted.groupBy(by, "column_name", "value").agg(
        count("*").alias("uses")
    )
    # Aggregate values with the same frequency first, which leaves few rows to rank even for an id column.
    frequency_stats = value_counts.groupBy(by, "column_name", "uses").agg(
        count("*").alias("groups"),
        count("value").alias("known"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return frequency_stats.groupBy(by, "column_name").agg(
        expr("sum(uses * groups) AS n_rows"),
        expr("sum(uses * (groups - known)) AS n_nulls"),
        expr("sum(known) AS n_distinct"),
        expr("string(min(lowest)) AS min_value"),
        expr("string(max(highest)) AS max_value"),
        expr("string(max_by(lowest, if(known > 0, uses, 0))) AS top_value"),
        expr("max(if(known > 0, uses, 0)) AS top_count"),
    )
