"""Input readers shared across jobs. Each selects only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkledger.hockey.games import RESULT_INPUT_COLUMNS, game_results
from rinkledger.sales.publishers import (
    TOTALS_INPUT_COLUMNS,
    filter_by_period,
    cast_sales_to_decimal,
)
from rinkledger.sources.parquet import read_table


def read_shots(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the shot columns needed to compute game results, plus any `extra_cols`."""
    return read_table(spark, data_dir, "shots", [*RESULT_INPUT_COLUMNS, *extra_cols])


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shot log aggregated to one row per game. Filters on the game key are still pushed down to the scan."""
    return game_results(read_shots(spark, data_dir))


def read_sales(
    spark: SparkSession, data_dir: str, first_year: int, last_year: int
) -> DataFrame:
    """Read the publisher, year, and EU and global sales for a range of years, with sales as exact decimals."""
    sales = read_table(spark, data_dir, "game_sales", TOTALS_INPUT_COLUMNS)
    return cast_sales_to_decimal(filter_by_period(sales, first_year, last_year))
