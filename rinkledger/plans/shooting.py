"""Shooting rates and approximate statistics over the full shot log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkledger.hockey import shooting, sketches
from rinkledger.plans.inputs import read_shots


def team_shot_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attempt share, shooting rate and save rate by score state (leading, level or trailing)."""
    return shooting.team_shot_shares(
        read_shots(spark, data_dir, "homeTeamGoals", "awayTeamGoals")
    )


def shot_conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot conversion rates by season, shot type and zone, including all subtotals."""
    return shooting.build_conversion_cube(
        read_shots(spark, data_dir, "shotType", "location")
    )


def rebound_conversion(
    spark: SparkSession, data_dir: str, seconds: int = shooting.REBOUND_SECONDS
) -> DataFrame:
    """Compute each team's conversion rate for rebound and non-rebound shots."""
    return shooting.rebound_conversion(read_shots(spark, data_dir, "shotID"), seconds)


def approx_season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of shots, games, teams and matchups, per season and overall."""
    return sketches.estimate_season_cardinalities(read_shots(spark, data_dir, "shotID"))


def approx_shot_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate game-time quantiles for shots, misses and goals in each season."""
    return sketches.estimate_shot_time_quantiles(read_shots(spark, data_dir))
