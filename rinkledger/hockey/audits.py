"""Game-level data quality checks for inconsistent game keys and results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from rinkledger.functions.rules import get_matching_rule_names
from rinkledger.functions.shots import GAME_KEY, is_goal, is_playoff
from rinkledger.hockey.games import (
    SCORE_COLUMNS,
    game_results,
    goal_count_aggs,
    build_goal_log,
    had_extra_time_goal,
    home_margin,
)
from rinkledger.operators.joins import null_safe_join


def find_identity_conflicts(shots: DataFrame) -> DataFrame:
    """Return the variants of each game id whose rows conflict on the teams or the playoff flag.

    The main variant has the most rows; ties are broken by the lowest shot id.
    """
    game_id_cols = ["season", "game_id"]
    variants = shots.groupBy(*GAME_KEY).agg(
        count("*").alias("n_rows"), F.min("shotID").alias("first_shot")
    )
    main_shot = min_by("first_shot", struct(-col("n_rows"), "first_shot"))
    conflicts = (
        variants.groupBy(*game_id_cols)
        .agg(count("*").alias("variants"), main_shot.alias("main_shot"))
        .filter("variants > 1")
    )
    is_main = (col("first_shot") == col("main_shot")).alias("is_main")
    return null_safe_join(variants, conflicts, game_id_cols).select(
        *GAME_KEY, "n_rows", "variants", is_main
    )


def missing_goals(shots: DataFrame) -> DataFrame:
    """Return games whose scoreboard shows more goals than there are deduplicated goal rows."""

    def score_after_shot(score_col: str, side: str) -> Column:
        return col(score_col).cast("bigint") + when(is_goal(side), 1).otherwise(0)

    def count_missing(implied_col: str, counted_col: str) -> Column:
        return greatest(col(implied_col) - col(counted_col), lit(0))

    implied_scores = {
        "implied_home": score_after_shot("homeTeamGoals", "HOME"),
        "implied_away": score_after_shot("awayTeamGoals", "AWAY"),
    }
    return (
        build_goal_log(
            shots, *(F.max(score).alias(name) for name, score in implied_scores.items())
        )
        .groupBy(*GAME_KEY)
        .agg(
            *goal_count_aggs(),
            *(coalesce(F.max(name), lit(0)).alias(name) for name in implied_scores),
        )
        .withColumn(
            "missing_goals",
            count_missing("implied_home", "homeGoals")
            + count_missing("implied_away", "awayGoals"),
        )
        .filter("missing_goals > 0")
    )


def find_invalid_results(shots: DataFrame) -> DataFrame:
    """Return one row per game and `issue` for results that violate the rules or contradict the recorded winner."""
    games = game_results(
        shots,
        bool_or(col("homeTeamWon") == 1).alias("home_win_recorded"),
        bool_or(col("homeTeamWon") == 0).alias("home_loss_recorded"),
    )
    lead = home_margin()
    extra_time = had_extra_time_goal()
    rules = {
        "playoff_draw": is_playoff() & (lead == 0),
        "level_after_extra_goal": extra_time & (lead == 0),
        "extra_time_margin": extra_time & (F.abs(lead) > 1),
        "winner_mismatch": ((lead > 0) & col("home_loss_recorded"))
        | ((lead < 0) & col("home_win_recorded")),
    }
    return games.select(
        *GAME_KEY,
        explode(get_matching_rule_names(rules)).alias("issue"),
        *SCORE_COLUMNS,
    )
