"""Jobs for game results and in-game scoring statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from rinkledger.functions.shots import GAME_KEY
from rinkledger.hockey import game_flow, games
from rinkledger.plans.inputs import read_games, read_shots
from rinkledger.plans.reporting import log_row_count


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game, ordered by season and game id, with each side's goals and the last goal's time."""
    return log_row_count(read_games(spark, data_dir), "games").orderBy(
        *map(asc_nulls_last, GAME_KEY)
    )


def game_lookup(spark: SparkSession, data_dir: str, game_id: int = 20425) -> DataFrame:
    """Return the results for one game id across all seasons."""
    return read_games(spark, data_dir).filter(col("game_id") == game_id)


def games_preview(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the first `size` games, ordered by season and game id."""
    return (
        read_games(spark, data_dir).orderBy(*map(asc_nulls_last, GAME_KEY)).limit(size)
    )


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per game, one from each team's perspective."""
    team_games_df = games.team_games(read_games(spark, data_dir))
    return team_games_df.select(
        *GAME_KEY, "side", "teamCode", "goalsFor", "goalsAgainst", "lastGoalTime"
    )


def game_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regular-season game with its winning team."""
    return games.get_game_winners(read_games(spark, data_dir)).drop("lastGoalTime")


def game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and away points for every regular-season game."""
    return games.game_points(read_games(spark, data_dir))


def non_regulation_games(
    spark: SparkSession, data_dir: str, team: str = "HVK", season: int = 2021
) -> DataFrame:
    """Return a team's regular-season games that were not decided in regulation, for auditing its points."""
    return games.non_regulation_games(read_games(spark, data_dir), team, season)


def period_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's goals by period and in extra time, for every game."""
    return game_flow.period_line_scores(read_shots(spark, data_dir))


def game_lead_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first side to score, largest leads, lead changes and comeback deficit for every game."""
    return game_flow.compute_lead_stats(read_shots(spark, data_dir, "shotID"))
