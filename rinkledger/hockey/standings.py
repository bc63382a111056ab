"""Regular-season standings and the views derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, try_divide, when

from rinkledger.functions.scoring import THREE_POINTS, TWO_POINTS, PointsScheme
from rinkledger.functions.shots import TEAM_SEASON_KEY, is_playoff, is_regular
from rinkledger.hockey.games import (
    game_results,
    had_extra_time_goal,
    home_margin,
    margin,
    team_games,
    team_points,
)
from rinkledger.operators.joins import null_safe_join
from rinkledger.operators.ranking import top_n_per_group, with_rank
from rinkledger.storage.workspace import materialize


def standings(
    games: DataFrame, *extra_aggs: Column, scheme: PointsScheme = THREE_POINTS
) -> DataFrame:
    """Compute each team's regular-season record per season, plus any `extra_aggs` over its games.

    Every game not won counts as a loss, so a tie is a loss for both teams. Winless teams are included.
    """
    return (
        team_games(games.filter(is_regular()))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("games"),
            count_if(margin() > 0).alias("wins"),
            count_if(margin() <= 0).alias("losses"),
            F.sum("goalsFor").alias("goalsScored"),
            F.sum("goalsAgainst").alias("goalsConceded"),
            F.sum(team_points(scheme)).alias("points"),
            *extra_aggs,
        )
    )


def season_totals(team_standings: DataFrame) -> DataFrame:
    """Select games played, goals and points from the output of `standings`."""
    games_played = col("games").alias("gamesPlayed")
    return team_standings.select(
        *TEAM_SEASON_KEY, games_played, "goalsScored", "goalsConceded", "points"
    )


def count_wins(team_standings: DataFrame) -> DataFrame:
    """Select win counts from the output of `standings`, excluding winless teams."""
    return team_standings.filter("wins > 0").select(
        *TEAM_SEASON_KEY, col("wins").alias("gamesWon")
    )


def loss_counts(team_standings: DataFrame) -> DataFrame:
    """Select loss counts (games played minus games won) from the output of `standings`."""
    return team_standings.select(*TEAM_SEASON_KEY, col("losses").alias("totalLosses"))


def get_worst_teams(team_standings: DataFrame) -> DataFrame:
    """Return the teams with the fewest points in each season, including ties."""
    return top_n_per_group(team_standings, ["season"], [asc("points")]).drop("position")


def get_worst_team_in_season(team_standings: DataFrame, season: int) -> DataFrame:
    """Return the team with the fewest points in `season`, breaking ties by ascending team code."""
    return (
        team_standings.filter(col("season") == season)
        .orderBy("points", "teamCode")
        .limit(1)
    )


def rank_standings(team_standings: DataFrame) -> DataFrame:
    """Rank teams per season by points, wins, goal difference and goals scored, and add the points behind the leader."""
    tie_breakers = ["wins", "goal_difference", "goalsScored"]
    team_standings = materialize(
        team_standings.withColumn(
            "goal_difference", col("goalsScored") - col("goalsConceded")
        )
    )
    max_points = team_standings.groupBy("season").agg(
        F.max("points").alias("most_points")
    )
    return null_safe_join(
        with_rank(team_standings, ["season"], "points", tie_breakers),
        max_points,
        ["season"],
    ).select(
        *TEAM_SEASON_KEY,
        col("position").cast("int"),
        "points",
        *tie_breakers,
        (col("most_points") - col("points")).alias("points_behind"),
    )


def compare_schemes(
    games: DataFrame, alt_scheme: PointsScheme = TWO_POINTS
) -> DataFrame:
    """Compare each team's points and position under the default scheme and `alt_scheme`."""
    team_standings = materialize(
        standings(games, F.sum(team_points(alt_scheme)).alias("alt_points"))
    )
    by_scheme = team_standings.unpivot(
        list(TEAM_SEASON_KEY), ["points", "alt_points"], "scheme", "total"
    )

    def value_for_scheme(scheme: str, column: str) -> Column:
        return F.max(when(col("scheme") == scheme, col(column)))

    return (
        with_rank(by_scheme, ["season", "scheme"], "total")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            value_for_scheme("points", "total").alias("points"),
            value_for_scheme("alt_points", "total").alias("alt_points"),
            value_for_scheme("points", "position").cast("int").alias("position"),
            value_for_scheme("alt_points", "position")
            .cast("int")
            .alias("alt_position"),
        )
        .withColumn("places_gained", col("position") - col("alt_position"))
    )


def home_away_splits(games: DataFrame) -> DataFrame:
    """Compute each team's home and away records. `home_edge` is home minus away points per game."""

    def record_aggs(side: str) -> list[Column]:
        is_side = col("side") == side
        prefix = side.lower()
        return [
            count_if(is_side).alias(f"{prefix}_games"),
            count_if(is_side & (margin() > 0)).alias(f"{prefix}_wins"),
            F.sum(when(is_side, col("points")).otherwise(0)).alias(f"{prefix}_points"),
        ]

    home_advantage = try_divide("home_points", "home_games") - try_divide(
        "away_points", "away_games"
    )
    return (
        team_games(games.filter(is_regular()))
        .withColumn("points", team_points())
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*record_aggs("HOME"), *record_aggs("AWAY"))
        .withColumn("home_edge", home_advantage)
    )


def season_over_season(team_standings: DataFrame) -> DataFrame:
    """Compare each team's points per game with the immediately preceding season, if it played in that season."""
    # A team has one row per season, so its window partition stays small.
    previous_season_window = (
        Window.partitionBy("teamCode")
        .orderBy(col("season").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return (
        team_standings.select(
            *TEAM_SEASON_KEY,
            "games",
            (col("points") / col("games")).alias("points_per_game"),
        )
        .withColumn(
            "previous_points_per_game",
            F.max("points_per_game").over(previous_season_window),
        )
        .withColumn("change", col("points_per_game") - col("previous_points_per_game"))
    )


def shootout_records(shots: DataFrame) -> DataFrame:
    """Count each team's shootouts (regular-season games still tied after extra time) and shootout wins and losses.

    Shootouts are not logged, so the outcome comes from the recorded winner. A game whose rows do not agree on a
    winner counts as neither a win nor a loss.
    """
    home_won = when(col("homeTeamWon").isin(0, 1), col("homeTeamWon") == 1)
    games = game_results(
        shots,
        when(F.min(home_won) == F.max(home_won), F.max(home_won)).alias("home_won"),
    )
    is_shootout = (home_margin() == 0) & ~had_extra_time_goal()
    is_win = col("home_won") == (col("side") == "HOME")
    return (
        team_games(games.filter(is_regular() & is_shootout))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("shootouts"),
            count_if(is_win).alias("wins"),
            count_if(~is_win).alias("losses"),
        )
    )


def compute_scoring_trends(games: DataFrame) -> DataFrame:
    """Compute scoring, home advantage and extra-time metrics per season, separately for regular and playoff games."""
    total_goals = col("homeGoals") + col("awayGoals")
    goal_margin = home_margin()

    def share_of_games(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        games.filter(is_regular() | is_playoff())
        .groupBy("season", "isPlayOffGame")
        .agg(
            count("*").alias("games"),
            count_if(total_goals == 0).alias("goalless_games"),
            avg(total_goals).alias("goals_per_game"),
            share_of_games(goal_margin > 0).alias("home_win_share"),
            share_of_games(goal_margin == 0).alias("level_share"),
            share_of_games((goal_margin != 0) & had_extra_time_goal()).alias(
                "extra_time_share"
            ),
        )
    )
