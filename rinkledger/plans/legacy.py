"""Jobs that apply the legacy rules, for reconciliation with earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkledger.hockey import legacy
from rinkledger.hockey.standings import get_worst_teams
from rinkledger.plans.inputs import read_sales, read_shots
from rinkledger.sales.publishers import (
    FIRST_YEAR,
    LAST_YEAR,
    top_publisher_years,
    drop_missing_eu_sales,
)


def legacy_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game results, leaving `lastGoalTime` null for scoreless games."""
    return legacy.game_results(read_shots(spark, data_dir))


def legacy_game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points for each game, awarding the away team none in scoreless games."""
    return legacy.game_points(legacy_game_results(spark, data_dir))


def legacy_game_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game with its winner, awarding ties to the away team."""
    return legacy_game_points(spark, data_dir).drop(
        "lastGoalTime", "home_points", "away_points"
    )


def legacy_playoff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playoff records, counting a tie as a loss for both teams."""
    return legacy.playoff_records(legacy_game_results(spark, data_dir)).orderBy(
        "season", "teamCode"
    )


def legacy_team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regular-season games, goals and legacy points by team and season."""
    return legacy.compute_season_totals(legacy_game_results(spark, data_dir))


def legacy_team_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season losses by team and season, leaving `teamCode` null for winless teams."""
    return legacy.count_losses(legacy_game_results(spark, data_dir))


def legacy_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings with legacy points, excluding winless teams."""
    return legacy.standings(legacy_game_results(spark, data_dir)).orderBy(
        "season", "teamCode"
    )


def legacy_worst_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's worst teams among those with at least one win."""
    return get_worst_teams(legacy.standings(legacy_game_results(spark, data_dir)))


def legacy_top_publisher_yearly_sales(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the top EU publisher's yearly totals, excluding records with missing EU sales."""
    return top_publisher_years(
        drop_missing_eu_sales(read_sales(spark, data_dir, first_year, last_year))
    )
