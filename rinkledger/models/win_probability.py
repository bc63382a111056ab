"""Predict the home team's win probability from the score and time remaining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, sqrt

from rinkledger.functions.numbers import clamp
from rinkledger.functions.shots import REGULATION_SECONDS, home_lead, is_playoff
from rinkledger.models.logistic import FIRST_HELD_OUT_SEASON, fit_logistic
from rinkledger.operators.copies import deduplicate
from rinkledger.storage.workspace import materialize

_CLOCK_STEP_SECONDS = 30
# Avoids division by zero when no time remains.
_TIME_REMAINING_EPSILON = 0.05


def win_probabilities(
    shots: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Return the `home_win_probability` for each distinct shot with a known time, score and winner."""
    lead = home_lead().try_cast("int").alias("home_lead")
    game_states = materialize(
        deduplicate(
            shots.select(
                "shotID",
                "season",
                "game_id",
                "time",
                lead,
                "homeTeamWon",
                "isPlayOffGame",
            ),
            "shotID",
        )
        .filter("time IS NOT NULL AND home_lead IS NOT NULL AND homeTeamWon IN (0, 1)")
        .withColumn("held_out", col("season") >= first_held_out_season)
    )
    model = fit_logistic(
        game_states.filter("NOT held_out"), _build_features(), col("homeTeamWon") == 1
    )
    return game_states.withColumn("home_win_probability", model.probability()).drop(
        "isPlayOffGame"
    )


def _build_features() -> dict[str, Column]:
    """Build game state features. The score behaves like a random walk, so the lead is divided by sqrt(time remaining)."""
    elapsed = floor(col("time") / _CLOCK_STEP_SECONDS) * _CLOCK_STEP_SECONDS
    fraction_remaining = clamp(1 - elapsed / REGULATION_SECONDS, 0, 1)
    lead = clamp(col("home_lead"), -5, 5)
    return {
        "lead": lead,
        "lead_against_clock": lead / sqrt(fraction_remaining + _TIME_REMAINING_EPSILON),
        "time_left": sqrt(fraction_remaining),
        "playoff": is_playoff(),
    }
