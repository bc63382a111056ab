"""Forecast each regular-season game from both teams' previous games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count_if,
    lit,
    struct,
    when,
)

from rinkledger.functions.numbers import clamp
from rinkledger.functions.shots import TEAM_SEASON_KEY, is_regular
from rinkledger.hockey.games import game_results, margin, team_games
from rinkledger.models.logistic import FIRST_HELD_OUT_SEASON, fit_logistic
from rinkledger.operators.joins import null_safe_join
from rinkledger.operators.sequences import with_prefix_sums
from rinkledger.storage.workspace import materialize

_FIXTURE_KEY = ("season", "game_id", "homeTeamCode", "awayTeamCode")
# A game's weight is multiplied by this factor for each season since it was played.
_SEASON_DECAY = 0.6
# Smooth each team's averages with this many zero-margin games, so a new team is treated as average.
_PRIOR_GAMES = 15


def forecast_games(
    shots: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Return every regular-season game with `home_won`, `held_out` and the predicted `home_win_probability`."""
    matchups = materialize(
        compute_matchup_features(shots).withColumn(
            "held_out", col("season") >= first_held_out_season
        )
    )
    features = {
        "goal_edge": F.round("goal_edge", 2),
        "shot_edge": F.round(col("shot_edge") / 10, 2),
    }
    model = fit_logistic(matchups.filter("NOT held_out"), features, col("home_won"))
    return matchups.select(
        *_FIXTURE_KEY,
        "home_won",
        "held_out",
        model.probability().alias("home_win_probability"),
    )


def compute_matchup_features(shots: DataFrame) -> DataFrame:
    """Compute each game's home-minus-away difference in historical average goal and shot margins."""
    home_sign = when(col("side") == "HOME", 1).otherwise(-1)
    home_shot_margin = count_if(col("team") == "HOME") - count_if(col("team") == "AWAY")
    team_games_df = team_games(
        game_results(
            shots.filter(is_regular()), home_shot_margin.alias("home_shot_margin")
        )
    )
    # Clamp the margins so one outlier or heavily duplicated game cannot dominate a team's history.
    metrics = {
        "games": lit(1),
        "goals": clamp(margin(), -5, 5),
        "shots": clamp(home_sign * col("home_shot_margin"), -40, 40),
    }

    def margin_diff(name: str) -> Column:
        return F.sum(home_sign * col(name) / (col("games") + _PRIOR_GAMES))

    return (
        _with_historical_totals(materialize(team_games_df), metrics)
        .groupBy(*_FIXTURE_KEY)
        .agg(
            bool_or(home_sign * margin() > 0).alias("home_won"),
            margin_diff("goals").alias("goal_edge"),
            margin_diff("shots").alias("shot_edge"),
        )
    )


def _with_historical_totals(
    team_games_df: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Sum each metric over the team's earlier games this season (by game id), plus decayed totals from prior seasons."""
    season_totals = team_games_df.groupBy(*TEAM_SEASON_KEY).agg(
        *(F.sum(c).alias(name) for name, c in metrics.items())
    )
    team_window = Window.partitionBy("teamCode").orderBy("season")
    history = collect_list(struct("season", *metrics)).over(
        team_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_with_decay(name: str) -> Column:
        def add_season(acc: Column, prior: Column) -> Column:
            return acc + prior[name] * F.pow(
                _SEASON_DECAY, col("season").cast("bigint") - prior["season"]
            )

        return aggregate("remembered", lit(0.0), add_season).alias(f"past_{name}")

    prior_totals = season_totals.withColumn("remembered", history).select(
        *TEAM_SEASON_KEY, *map(sum_with_decay, metrics)
    )
    running_totals = with_prefix_sums(
        team_games_df, TEAM_SEASON_KEY, ["game_id"], **metrics
    )
    return null_safe_join(running_totals, prior_totals, TEAM_SEASON_KEY).withColumns(
        {name: col(name) + col(f"past_{name}") for name in metrics}
    )
