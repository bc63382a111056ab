"""Shot-level metrics: attempt shares, conversion rates by shot type, and rebounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping_id,
    lit,
    nullif,
    signum,
    trim,
    try_divide,
    upper,
    when,
)

from rinkledger.functions.shots import (
    GAME_KEY,
    TEAM_SEASON_KEY,
    has_known_event,
    home_lead,
    is_attempt,
    is_goal,
    is_regular,
)
from rinkledger.operators.sequences import with_previous_row

REBOUND_SECONDS = 3
_SECONDS_PER_SLICE = 30


def team_shot_shares(shots: DataFrame) -> DataFrame:
    """Compute each team's regular-season attempts, shooting rate and save rate by score state."""
    # Pre-aggregate before the stack doubles the rows, one for each team's perspective.
    shot_counts = (
        shots.filter(is_regular() & is_attempt())
        .groupBy(
            "season",
            "homeTeamCode",
            "awayTeamCode",
            "team",
            signum(home_lead()).alias("home_lead"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_goal()).alias("goals"),
            count_if(col("event") == "SHOT").alias("saves"),
        )
    )
    stack_expr = """stack(2,
        homeTeamCode, team = 'HOME', home_lead,
        awayTeamCode, team = 'AWAY', -home_lead
    ) AS (teamCode, shooting, lead)"""
    lead = col("lead")
    is_shooting = col("shooting")
    score_state = (
        when(lead > 0, "leading")
        .when(lead < 0, "trailing")
        .when(lead == 0, "level")
        .otherwise("unknown")
    )

    def sum_for(name: str) -> Column:
        return F.sum(when(is_shooting, col(name)).otherwise(0))

    def sum_against(name: str) -> Column:
        return F.sum(when(~is_shooting, col(name)).otherwise(0))

    return (
        shot_counts.selectExpr("*", stack_expr)
        .groupBy(*TEAM_SEASON_KEY, score_state.alias("score_state"))
        .agg(
            sum_for("attempts").alias("attempts_for"),
            sum_against("attempts").alias("attempts_against"),
            (sum_for("attempts") / F.sum("attempts")).alias("attempt_share"),
            try_divide(sum_for("goals"), sum_for("goals") + sum_for("saves")).alias(
                "shooting_rate"
            ),
            try_divide(
                sum_against("saves"), sum_against("goals") + sum_against("saves")
            ).alias("save_rate"),
        )
    )


def build_conversion_cube(shots: DataFrame) -> DataFrame:
    """Compute goal rates by season, shot type and zone, with subtotals for every combination of these dimensions.

    Labels are trimmed and uppercased. `rollup_level` is a bitmask of the rolled-up dimensions (season = 4,
    shot type = 2, zone = 1), which distinguishes a subtotal from a group whose label is null.
    """
    dimensions = ["season", "shotType", "location"]
    # The cube expands its input eightfold, so run it on pre-aggregated counts instead of the raw log.
    shot_counts = (
        shots.filter(has_known_event())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("attempts"),
            count_if(col("event") != "MISS").alias("on_goal"),
            count_if(is_goal()).alias("goals"),
        )
        .withColumns(
            {
                name: nullif(upper(trim(name)), lit(""))
                for name in ("shotType", "location")
            }
        )
    )
    measures = ["attempts", "on_goal", "goals"]
    return (
        shot_counts.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(c).alias(c) for c in measures),
        )
        .select(
            "rollup_level",
            *dimensions,
            *measures,
            (col("goals") / col("attempts")).alias("goal_rate"),
        )
    )


def flag_rebounds(
    shots: DataFrame, *extra_columns: str, seconds: int = REBOUND_SECONDS
) -> DataFrame:
    """Return one row per attempt, with `extra_columns` and an `is_rebound` flag.

    A rebound directly follows a saved shot by the same team, at most `seconds` later. An attempt
    with a null time cannot be ordered and is never a rebound.
    """
    attempts = shots.filter(is_attempt()).select(
        "shotID", *GAME_KEY, "time", "team", "event", *extra_columns
    )
    partition_key = ["game_id", *(column for column in GAME_KEY if column != "game_id")]
    with_previous = with_previous_row(
        attempts,
        partition_key,
        "time",
        "shotID",
        ["team", "event"],
        reach=seconds,
        slice_width=_SECONDS_PER_SLICE,
    )
    rebound_expr = f"previous_event = 'SHOT' AND previous_team = team AND bigint(time) - previous_time <= {seconds}"
    return with_previous.select(
        *attempts.columns, expr(rebound_expr).eqNullSafe(True).alias("is_rebound")
    )


def rebound_conversion(shots: DataFrame, seconds: int = REBOUND_SECONDS) -> DataFrame:
    """Compute goal rates on rebounds and other attempts per team and season, excluding attempts with a null time."""
    shooting_team = when(col("team") == "HOME", col("homeTeamCode")).otherwise(
        col("awayTeamCode")
    )
    is_rebound = col("is_rebound")

    def goal_rate(condition: Column) -> Column:
        return try_divide(count_if(condition & is_goal()), count_if(condition))

    return (
        flag_rebounds(shots.filter("time IS NOT NULL"), seconds=seconds)
        .groupBy("season", shooting_team.alias("teamCode"))
        .agg(
            count("*").alias("attempts"),
            count_if(is_rebound).alias("rebounds"),
            count_if(is_rebound & is_goal()).alias("rebound_goals"),
            goal_rate(is_rebound).alias("rebound_goal_rate"),
            goal_rate(~is_rebound).alias("other_goal_rate"),
        )
    )
