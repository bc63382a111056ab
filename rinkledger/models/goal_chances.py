"""Expected goals (xG): the probability that a shot scores, using only features available at shot time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, expr, floor, lit, when

from rinkledger.functions.numbers import clamp
from rinkledger.functions.shots import (
    PERIOD_SECONDS,
    REGULATION_SECONDS,
    SHOT_TYPES,
    TEAM_SEASON_KEY,
    home_lead,
    is_goal,
)
from rinkledger.hockey.shooting import flag_rebounds
from rinkledger.models.logistic import FIRST_HELD_OUT_SEASON, fit_logistic
from rinkledger.storage.workspace import materialize_as_parquet


def expected_goals(
    shots: DataFrame,
    first_held_out_season: int = FIRST_HELD_OUT_SEASON,
    keep: Sequence[str] = ("shotID", "season"),
) -> DataFrame:
    """Return one row per attempt with the `keep` columns, `is_goal`, `held_out` and the predicted `goal_probability`."""
    shot_context = _encode_shot_context()
    attempts = flag_rebounds(shots.withColumns(shot_context), *shot_context).select(
        *keep,
        is_goal().alias("is_goal"),
        (col("season") >= first_held_out_season).alias("held_out"),
        "time",
        "is_rebound",
        *shot_context,
    )
    attempts = materialize_as_parquet(attempts)
    model = fit_logistic(
        attempts.filter("NOT held_out"), _build_features(), col("is_goal")
    )
    return attempts.select(
        *keep, "is_goal", "held_out", model.probability().alias("goal_probability")
    )


def team_expected_goals(
    shots: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Return actual and expected goals for and against, per team and season.

    `finishing` is goals scored above expected and `goaltending` is goals saved above expected.
    """
    group_keys = ["season", "homeTeamCode", "awayTeamCode", "team"]
    unpivot_teams_sql = "stack(2, homeTeamCode, team = 'HOME', awayTeamCode, team = 'AWAY') AS (teamCode, shooting)"
    return (
        expected_goals(shots, first_held_out_season, keep=group_keys)
        .groupBy(*group_keys)
        .agg(
            count_if("is_goal").alias("goals"),
            F.sum("goal_probability").alias("expected"),
        )
        .selectExpr("*", unpivot_teams_sql)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("sum(if(shooting, goals, 0)) AS goals_for"),
            expr("sum(if(shooting, expected, 0)) AS expected_for"),
            expr("sum(if(shooting, 0, goals)) AS goals_against"),
            expr("sum(if(shooting, 0, expected)) AS expected_against"),
        )
        .selectExpr(
            "*",
            "goals_for - expected_for AS finishing",
            "expected_against - goals_against AS goaltending",
        )
    )


def _encode_shot_context() -> dict[str, Column]:
    """Build compact encodings that replace the shot log's string columns before any shuffle."""
    is_home = col("team") == "HOME"
    attacking_zone = when(is_home, "AWAYZONE").otherwise("HOMEZONE")
    return {
        "technique": array_position(lit(list(SHOT_TYPES)), col("shotType")),
        "from_distance": col("location") != attacking_zone,
        "lead": clamp(when(is_home, home_lead()).otherwise(-home_lead()), -3, 3),
    }


def _build_features() -> dict[str, Column]:
    shot_type_flags = {
        name: col("technique") == index
        for index, name in enumerate(SHOT_TYPES, start=1)
    }
    return {
        **shot_type_flags,
        "from_distance": col("from_distance"),
        "rebound": col("is_rebound"),
        "lead": col("lead"),
        "score_gap": F.abs("lead"),
        "periods_played": clamp(floor(col("time") / PERIOD_SECONDS), 0, 2),
        "extra_time": col("time") > REGULATION_SECONDS,
    }
