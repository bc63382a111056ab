"""Game flow statistics: goals by period, leads and comebacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    signum,
    struct,
    when,
)

from rinkledger.functions.shots import (
    GAME_KEY,
    PERIOD_SECONDS,
    REGULATION_SECONDS,
    SIDES,
    goal_time,
    is_goal,
)
from rinkledger.hockey.games import build_goal_log
from rinkledger.operators.sequences import with_prefix_sums


def period_line_scores(shots: DataFrame) -> DataFrame:
    """Return goals by period for each game and side. Periods are derived from `time`, not the period column."""
    time = coalesce("time", lit(0))
    period_conditions = {
        "period_1": time <= PERIOD_SECONDS,
        "period_2": time.between(PERIOD_SECONDS + 1, 2 * PERIOD_SECONDS),
        "period_3": time.between(2 * PERIOD_SECONDS + 1, REGULATION_SECONDS),
        "extra_time": time > REGULATION_SECONDS,
    }

    def build_line_score(side: str) -> Column:
        is_side_goal = is_goal(side)
        period_goals = [
            count_if(is_side_goal & in_period).alias(name)
            for name, in_period in period_conditions.items()
        ]
        return struct(
            lit(side).alias("side"),
            *period_goals,
            count_if(is_side_goal).alias("goals"),
        )

    line_scores = shots.groupBy(*GAME_KEY).agg(
        array(*map(build_line_score, SIDES)).alias("lines")
    )
    return line_scores.select(*GAME_KEY, inline("lines"))


def compute_lead_stats(shots: DataFrame) -> DataFrame:
    """Compute each game's first scorer, leads and comebacks from its goals, ordered by time and shot id.

    A lead change is a goal that puts a side ahead when the other side was the last to lead.
    `comeback_deficit` is the largest lead that the loser held, and null in a tied game.
    """
    lead_before = col("lead_before")
    lead_after = col("lead_after")
    # A tying goal and the next go-ahead goal share a group key: the total goals while the game was tied.
    tie_key = when(lead_before == 0, col("goals_before")).when(
        lead_after == 0, col("goals_after")
    )
    tie_stats = (
        _build_running_scores(shots)
        .groupBy(*GAME_KEY, tie_key.alias("level_at"))
        .agg(
            F.sum("direction").alias("direction"),
            F.sum(lead_after - lead_before).alias("swing"),
            F.max(lead_after).alias("highest"),
            F.min(lead_after).alias("lowest"),
            # Duplicates of one goal can take a side from trailing to leading in a single row.
            count_if(signum(lead_before) * signum(lead_after) < 0).alias("leaps"),
        )
    )
    is_lead_change = col("level_at").isNotNull() & (F.abs("direction") == 2)
    game_stats = tie_stats.groupBy(*GAME_KEY).agg(
        F.sum(when(col("level_at") == 0, col("direction"))).alias("opening"),
        greatest(F.max("highest"), lit(0)).alias("largest_home_lead"),
        greatest(-F.min("lowest"), lit(0)).alias("largest_away_lead"),
        (count_if(is_lead_change) + F.sum("leaps")).alias("lead_changes"),
        F.sum("swing").alias("final_lead"),
    )
    return game_stats.select(
        *GAME_KEY,
        _when_sign("opening", lit("HOME"), lit("AWAY")).alias("first_scorer"),
        "largest_home_lead",
        "largest_away_lead",
        "lead_changes",
        _when_sign(
            "final_lead", col("largest_away_lead"), col("largest_home_lead")
        ).alias("comeback_deficit"),
    )


def _build_running_scores(shots: DataFrame) -> DataFrame:
    """Build the goal log with the home lead and total goals before and after each row.

    `direction` is 1 for a home goal, -1 for an away goal and 0 for placeholder rows that keep a game in the output.
    """
    direction = when(is_goal("HOME"), 1).when(is_goal("AWAY"), -1).otherwise(0)
    goals = build_goal_log(shots).select(
        *GAME_KEY,
        goal_time().alias("time"),
        "shotID",
        "copies",
        direction.alias("direction"),
    )
    lead_delta = col("direction") * col("copies")
    running_totals = with_prefix_sums(
        goals,
        GAME_KEY,
        ["time", "shotID"],
        lead_before=lead_delta,
        goals_before=F.abs(lead_delta),
    )
    return running_totals.withColumns(
        {
            "lead_after": col("lead_before") + lead_delta,
            "goals_after": col("goals_before") + F.abs(lead_delta),
        }
    )


def _when_sign(col_name: str, if_positive: Column, if_negative: Column) -> Column:
    return when(col(col_name) > 0, if_positive).when(col(col_name) < 0, if_negative)
