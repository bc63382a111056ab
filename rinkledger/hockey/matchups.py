"""Head-to-head records and strength of schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, when

from rinkledger.functions.shots import TEAM_SEASON_KEY, is_playoff, is_regular
from rinkledger.hockey.games import (
    drop_same_team_games,
    margin,
    team_games,
    team_points,
)
from rinkledger.operators.joins import null_safe_join

PAIR_KEY = ("team_a", "team_b")


def normalize_pairings(games: DataFrame) -> DataFrame:
    """Return each game from the perspective of `team_a`, the team whose code sorts first, whether home or away."""
    column_mapping = {
        "teamCode": "team_a",
        "opponent": "team_b",
        "goalsFor": "goals_a",
        "goalsAgainst": "goals_b",
    }
    return (
        team_games(games)
        .filter("teamCode < opponent")
        .withColumnsRenamed(column_mapping)
    )


def pairing_record_aggs() -> list[Column]:
    """Return aggregate expressions that count games and each team's wins in the output of `normalize_pairings`."""
    return [
        count("*").alias("games"),
        count_if(col("goals_a") > col("goals_b")).alias("wins_a"),
        count_if(col("goals_a") < col("goals_b")).alias("wins_b"),
    ]


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents, across regular-season and playoff games."""
    return (
        normalize_pairings(games.filter(is_regular() | is_playoff()))
        .groupBy(*PAIR_KEY)
        .agg(
            *pairing_record_aggs(),
            count_if(col("goals_a") == col("goals_b")).alias("level_games"),
            F.sum("goals_a").alias("goals_a"),
            F.sum("goals_b").alias("goals_b"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )


def compute_season_matchups(games: DataFrame) -> DataFrame:
    """Compute each team's regular-season totals per opponent. Every pair appears in both directions."""
    return (
        team_games(drop_same_team_games(games.filter(is_regular())))
        .groupBy(*TEAM_SEASON_KEY, "opponent")
        .agg(
            count("*").alias("games"),
            count_if(margin() < 0).alias("defeats"),
            F.sum(margin()).alias("margin"),
            F.sum(team_points()).alias("points"),
        )
    )


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Compute the mean, over a team's games, of the opponent's points per game against all other teams.

    A game is excluded from the mean if the opponent played no other team.
    """
    matchups = compute_season_matchups(games)
    totals = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("all_games"), F.sum("points").alias("all_points")
    )
    points_per_game_vs_others = expr(
        "try_divide(all_points - points, all_games - games)"
    )
    rated_games = F.sum(when(col("strength").isNotNull(), col("games")).otherwise(0))
    return (
        null_safe_join(matchups, totals, TEAM_SEASON_KEY)
        .select(
            "season",
            col("opponent").alias("teamCode"),
            "games",
            points_per_game_vs_others.alias("strength"),
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("games").alias("games"),
            rated_games.alias("rated_games"),
            try_divide(F.sum(col("strength") * col("games")), rated_games).alias(
                "opponent_strength"
            ),
        )
    )
