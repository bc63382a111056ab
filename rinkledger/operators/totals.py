"""Arithmetic on DataFrames of counter columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit


def add_totals(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the counter columns of two DataFrames by key, treating a key missing from either side as zero."""
    counter_cols = [column for column in left.columns if column not in key]
    return (
        left.unionByName(right)
        .groupBy(*key)
        .agg(*(F.sum(c).alias(c) for c in counter_cols))
    )


def subtract_totals(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Subtract the counter columns of `right` from those of `left` by key."""
    negated = right.withColumns({c: -col(c) for c in right.columns if c not in key})
    return add_totals(left, negated, key)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its name as `relation` and its row count as `n_rows`."""
    counts = (
        df.agg(lit(name).alias("relation"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
