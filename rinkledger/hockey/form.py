"""Regular-season team form: cumulative points, rolling points and streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from rinkledger.functions.shots import TEAM_SEASON_KEY, is_regular
from rinkledger.hockey.games import margin, team_games, team_points
from rinkledger.operators.sequences import with_lookback_columns, with_prefix_sums

# Game ids increase chronologically; the other columns are tiebreakers for games that share an id.
_GAME_SORT_COLUMNS = ("game_id", "homeTeamCode", "awayTeamCode", "side")
_GAMES_PER_SLICE = 1024


def standings_progression(games: DataFrame) -> DataFrame:
    """Return one row per team and game, with cumulative points and a rolling ten-game total."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_ten_points": F.sum("points").over(
                window.rowsBetween(-9, Window.currentRow)
            )
        }

    results = team_games(games.filter(is_regular())).select(
        *TEAM_SEASON_KEY, *_GAME_SORT_COLUMNS, "opponent", team_points().alias("points")
    )
    running_totals = with_prefix_sums(
        results,
        TEAM_SEASON_KEY,
        _GAME_SORT_COLUMNS,
        earlier_games=lit(1),
        earlier_points=col("points"),
    ).select(
        *TEAM_SEASON_KEY,
        (col("earlier_games") + 1).alias("game_no"),
        "game_id",
        "opponent",
        "points",
        (col("earlier_points") + col("points")).alias("total_points"),
    )
    return with_lookback_columns(
        running_totals,
        TEAM_SEASON_KEY,
        ["game_no"],
        build_rolling_columns,
        reach=9,
        slice_width=_GAMES_PER_SLICE,
    )


def compute_longest_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's longest win and loss streaks, and its final streak (negative for losses)."""
    won, length = col("won"), col("length")
    results = team_games(games.filter(is_regular())).select(
        *TEAM_SEASON_KEY, *_GAME_SORT_COLUMNS, (margin() > 0).alias("won")
    )
    running_totals = with_prefix_sums(
        results,
        TEAM_SEASON_KEY,
        _GAME_SORT_COLUMNS,
        wins=won.cast("int"),
        losses=(~won).cast("int"),
    )
    # Gaps and islands: the loss count is constant during a win streak and vice versa, so it identifies the streak.
    streak_id = when(won, col("losses")).otherwise(col("wins"))
    streaks = running_totals.groupBy(
        *TEAM_SEASON_KEY, "won", streak_id.alias("run")
    ).agg(count("*").alias("length"), F.min(col("wins") + col("losses")).alias("start"))
    signed_length = when(won, length).otherwise(-length)
    return streaks.groupBy(*TEAM_SEASON_KEY).agg(
        F.max(when(won, length).otherwise(0)).alias("longest_win_streak"),
        F.max(when(~won, length).otherwise(0)).alias("longest_loss_streak"),
        max_by(signed_length, "start").alias("final_streak"),
    )
