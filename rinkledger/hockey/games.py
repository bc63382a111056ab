"""Aggregate shots into game results, and unpivot games into per-team rows.

Aggregating shots into games is the only step that reads every row. It is a single hash aggregate with
partial aggregation before the shuffle, so downstream steps process about 1/80 of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from rinkledger.functions.scoring import THREE_POINTS, PointsScheme
from rinkledger.functions.shots import (
    GAME_KEY,
    REGULATION_SECONDS,
    goal_time,
    is_goal,
    is_regular,
)

# Shot columns required to compute game results.
RESULT_INPUT_COLUMNS = (*GAME_KEY, "time", "team", "event")
SCORE_COLUMNS = ("homeGoals", "awayGoals", "lastGoalTime")


def goal_count_aggs() -> list[Column]:
    """Return aggregate expressions that count each side's goals in a game."""
    return [
        count_if(is_goal("HOME")).alias("homeGoals"),
        count_if(is_goal("AWAY")).alias("awayGoals"),
    ]


def game_results(shots: DataFrame, *extras: Column) -> DataFrame:
    """Return one row per game with each side's goals, the last goal time and any `extras` aggregates.

    Scores are counted from goal rows, including duplicates, and never read from the scoreboard.
    Goalless games are kept, with `lastGoalTime` 0. `shots` may be a streaming DataFrame.
    """
    last_goal_time = coalesce(F.max(goal_time()), lit(0)).alias("lastGoalTime")
    return shots.groupBy(*GAME_KEY).agg(*goal_count_aggs(), last_goal_time, *extras)


def build_goal_log(
    shots: DataFrame, *extras: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct goal, plus one row per game that aggregates its non-goal shots.

    This deduplicates goals while shuffling only a small part of the log. In the non-goal row,
    `shotID`, `time`, `team` and `event` are null. `copies` counts the aggregated rows.
    `by` lists additional grouping columns.
    """
    goal_cols = [
        when(is_goal(), col(name)).alias(name)
        for name in ("shotID", "time", "team", "event")
    ]
    return shots.groupBy(*GAME_KEY, *by, *goal_cols).agg(
        count("*").alias("copies"), *extras
    )


def team_games(games: DataFrame) -> DataFrame:
    """Unpivot each game in one pass to two rows with `side`, `teamCode`, `opponent`, `goalsFor` and `goalsAgainst`."""
    unpivot_expr = """stack(2,
        'HOME', homeTeamCode, awayTeamCode, homeGoals, awayGoals,
        'AWAY', awayTeamCode, homeTeamCode, awayGoals, homeGoals
    ) AS (side, teamCode, opponent, goalsFor, goalsAgainst)"""
    return games.selectExpr("*", unpivot_expr).drop("homeGoals", "awayGoals")


def home_margin() -> Column:
    """Return home goals minus away goals for a `game_results` row."""
    return expr("homeGoals - awayGoals")


def had_extra_time_goal() -> Column:
    """Return whether the last goal came after regulation for a `game_results` or `team_games` row."""
    return expr(f"lastGoalTime > {REGULATION_SECONDS}")


def margin() -> Column:
    """Return the team's goal difference for a `team_games` row."""
    return expr("goalsFor - goalsAgainst")


def team_points(scheme: PointsScheme = THREE_POINTS) -> Column:
    """Return the points the team earned for a `team_games` row."""
    return scheme.award(col("side"), margin(), col("lastGoalTime"))


def drop_same_team_games(games: DataFrame) -> DataFrame:
    """Drop games whose home and away teams are the same."""
    return games.filter("homeTeamCode <> awayTeamCode")


def get_game_winners(games: DataFrame) -> DataFrame:
    """Return regular-season games with the winner as `teamCode`, which is null for a tied game."""
    winner = when(home_margin() > 0, col("homeTeamCode")).when(
        home_margin() < 0, col("awayTeamCode")
    )
    return (
        games.filter(is_regular()).drop("isPlayOffGame").withColumn("teamCode", winner)
    )


def game_points(games: DataFrame, scheme: PointsScheme = THREE_POINTS) -> DataFrame:
    """Return regular-season games with their winner, `home_points` and `away_points`."""
    lead = home_margin()
    last_goal_time = col("lastGoalTime")
    return get_game_winners(games).withColumns(
        {
            "home_points": scheme.award(lit("HOME"), lead, last_goal_time),
            "away_points": scheme.award(lit("AWAY"), -lead, last_goal_time),
        }
    )


def non_regulation_games(
    games: DataFrame, team: str, season: int, scheme: PointsScheme = THREE_POINTS
) -> DataFrame:
    """Return the team's regular-season games in `season` in which neither side earned full points."""
    involves_team = (col("homeTeamCode") == team) | (col("awayTeamCode") == team)
    no_full_points = (col("home_points") != scheme.win) & (
        col("away_points") != scheme.win
    )
    return (
        game_points(games.filter(involves_team & (col("season") == season)), scheme)
        .filter(no_full_points)
        .drop("teamCode")
    )
