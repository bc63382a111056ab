"""Playoff records, series and their relation to the regular season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from rinkledger.functions.shots import TEAM_SEASON_KEY, is_playoff, is_regular
from rinkledger.hockey.games import margin, team_games, team_points
from rinkledger.hockey.matchups import PAIR_KEY, normalize_pairings, pairing_record_aggs
from rinkledger.operators.ranking import first_per_group, with_rank
from rinkledger.operators.sequences import with_prefix_sums
from rinkledger.storage.workspace import materialize


def playoff_records(games: DataFrame) -> DataFrame:
    """Count playoff games, wins and losses per team and season. A tie is neither a win nor a loss."""
    return (
        team_games(games.filter(is_playoff()))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("games"),
            count_if(margin() > 0).alias("wins"),
            count_if(margin() < 0).alias("losses"),
        )
    )


def get_best_teams(records: DataFrame) -> DataFrame:
    """Return the team with the most playoff wins in each season, breaking ties by ascending team code."""
    return first_per_group(records, ["season"], _ranking_order())


def get_best_team_in_season(records: DataFrame, season: int) -> DataFrame:
    """Return the `get_best_teams` row for a single season."""
    return records.filter(col("season") == season).orderBy(*_ranking_order()).limit(1)


def compute_playoff_series(games: DataFrame, wins_needed: int = 4) -> DataFrame:
    """Return one row per season and pair of playoff opponents, with the series winner if it was decided.

    The log does not record the round, so `round_no` is inferred as 1 plus the larger of the two teams'
    counts of series that began earlier.
    """
    series = (
        normalize_pairings(games.filter(is_playoff()))
        .groupBy("season", *PAIR_KEY)
        .agg(F.min("game_id").alias("first_game_id"), *pairing_record_aggs())
    )
    team_series = series.withColumn("teamCode", explode(array(*PAIR_KEY)))
    is_decided = (greatest("wins_a", "wins_b") >= wins_needed) & (
        col("wins_a") != col("wins_b")
    )
    series_leader = when(col("wins_a") > col("wins_b"), col("team_a")).otherwise(
        col("team_b")
    )
    return (
        with_prefix_sums(
            team_series, TEAM_SEASON_KEY, ["first_game_id"], earlier_series=lit(1)
        )
        .groupBy(*series.columns)
        .agg((F.max("earlier_series") + 1).cast("int").alias("round_no"))
        .select(
            "season",
            *PAIR_KEY,
            "round_no",
            "first_game_id",
            "games",
            "wins_a",
            "wins_b",
        )
        .withColumn("winner", when(is_decided, series_leader))
    )


def playoff_qualification(games: DataFrame) -> DataFrame:
    """Return each team's regular-season position and playoff record, including teams that have only one of the two."""
    team_seasons = (
        team_games(games.filter(is_regular() | is_playoff()))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count_if(is_regular()).alias("regular_games"),
            F.sum(when(is_regular(), team_points()).otherwise(0)).alias("points"),
            count_if(is_playoff()).alias("playoff_games"),
            count_if(is_playoff() & (margin() > 0)).alias("playoff_wins"),
        )
    )
    return with_rank(materialize(team_seasons), ["season"], "points").select(
        *TEAM_SEASON_KEY,
        "regular_games",
        "points",
        when(col("regular_games") > 0, col("position").cast("int")).alias(
            "regular_position"
        ),
        (col("playoff_games") > 0).alias("qualified"),
        "playoff_games",
        "playoff_wins",
    )


def _ranking_order() -> list[Column]:
    return [desc("wins"), asc("teamCode")]
