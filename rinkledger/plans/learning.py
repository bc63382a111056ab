"""Clustering and prediction jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rinkledger.models import (
    buildings,
    eu_sales,
    game_forecast,
    goal_chances,
    win_probability,
)
from rinkledger.models.evaluation import estimate_score, probability_score
from rinkledger.models.logistic import FIRST_HELD_OUT_SEASON
from rinkledger.plans.inputs import read_shots
from rinkledger.sources.parquet import read_table

_POSITION = ("building_id", "east_km", "north_km")
_SCOREBOARD = ("homeTeamGoals", "awayTeamGoals")
_SITUATION = ("shotID", "shotType", "location", *_SCOREBOARD)


def building_clusters(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Assign each building to one of `k` clusters based on its coordinates."""
    return buildings.cluster_buildings(
        read_table(spark, data_dir, "buildings", _POSITION), k
    )


def building_cluster_count(
    spark: SparkSession, data_dir: str, min_k: int = 2, max_k: int = 10
) -> DataFrame:
    """Cluster the buildings for a range of k values and identify the k with the best cluster separation."""
    return buildings.compare_cluster_counts(
        read_table(spark, data_dir, "buildings", _POSITION), min_k, max_k
    )


def expected_goals(
    spark: SparkSession, data_dir: str, held_out_from: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Predict the goal probability of each shot."""
    return goal_chances.expected_goals(
        read_shots(spark, data_dir, *_SITUATION), held_out_from
    )


def team_expected_goals(
    spark: SparkSession, data_dir: str, held_out_from: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Compare actual and expected goals for and against, by team and season."""
    return goal_chances.team_expected_goals(
        read_shots(spark, data_dir, *_SITUATION), held_out_from
    )


def in_game_win_probability(
    spark: SparkSession, data_dir: str, held_out_from: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Predict the home team's win probability at the time of each shot."""
    shots = read_shots(spark, data_dir, "shotID", "homeTeamWon", *_SCOREBOARD)
    return win_probability.win_probabilities(shots, held_out_from)


def game_outcome_forecast(
    spark: SparkSession, data_dir: str, held_out_from: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Predict the home team's win probability before each regular-season game from earlier results."""
    return game_forecast.forecast_games(read_shots(spark, data_dir), held_out_from)


def eu_sales_imputation(
    spark: SparkSession,
    data_dir: str,
    held_out_from: int = eu_sales.FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Estimate EU sales for every record so that missing values can be imputed."""
    return eu_sales.estimate_eu_sales(
        read_table(spark, data_dir, "game_sales"), held_out_from
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error on its holdout set with that of a constant baseline."""
    scores = {
        job.__name__: score_fn(job(spark, data_dir), prediction_col, label_col)
        for job, score_fn, prediction_col, label_col in [
            (expected_goals, probability_score, "goal_probability", "is_goal"),
            (
                in_game_win_probability,
                probability_score,
                "home_win_probability",
                "homeTeamWon",
            ),
            (
                game_outcome_forecast,
                probability_score,
                "home_win_probability",
                "home_won",
            ),
            (eu_sales_imputation, estimate_score, "eu_estimate", "EU_Sales"),
        ]
    }
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("model"), "*") for name, df in scores.items()),
    )
