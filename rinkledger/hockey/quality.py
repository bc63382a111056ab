"""Row-level data quality checks for the shot log: validation rules, duplicate counts and profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    when,
)

from rinkledger.functions.rules import get_matching_rule_names
from rinkledger.functions.shots import (
    PERIOD_SECONDS,
    REGULAR_GAME_LIMIT_SECONDS,
    ZONES,
    has_known_event,
    has_known_side,
    is_goal,
    is_playoff,
    is_regular,
)
from rinkledger.operators.copies import count_distinct_in_block, id_block
from rinkledger.storage.workspace import (
    materialize,
    small_shuffle_settings,
    small_split_settings,
    using_settings,
)

VALID = "valid"
QUARANTINED = "quarantined"
SHOTS_PER_TASK = 2_000_000


def build_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid shot must satisfy, keyed by rule name. A null result counts as a violation."""
    time = col("time")
    period_end = col("period").cast("bigint") * PERIOD_SECONDS
    return {
        "flag": is_regular() | is_playoff(),
        "side": has_known_side(),
        "event": has_known_event(),
        "location": col("location").isin(*ZONES),
        "time": time >= 0,
        "overlong": ~(is_regular() & (time > REGULAR_GAME_LIMIT_SECONDS)).eqNullSafe(
            True
        ),
        "period": time.between(period_end - PERIOD_SECONDS, period_end),
        "score": (col("homeTeamGoals") >= 0) & (col("awayTeamGoals") >= 0),
        "winner": col("homeTeamWon").isin(0, 1),
        "opponent": col("homeTeamCode") != col("awayTeamCode"),
    }


def validate(shots: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of any violated rules, and a `status` of valid or quarantined to every row."""
    broken_rules = get_matching_rule_names(
        {
            name: ~rule.eqNullSafe(True)
            for name, rule in build_validation_rules().items()
        }
    )
    status = when(isnull("broken_rules"), VALID).otherwise(QUARANTINED)
    return shots.withColumn("broken_rules", broken_rules).withColumn("status", status)


def get_rule_violations(quarantined: DataFrame) -> DataFrame:
    """Return one row per shot and violated rule, with the number of occurrences in `copies`."""
    violations = quarantined.select(
        "shotID", explode("broken_rules").alias("rule"), "season", "game_id"
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("copies"))


def summarize_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Compute deduplication metrics per season from distinct shots and their `copies` counts."""
    duplicate_count = col("copies") - 1
    metrics = {
        "rows_in": F.sum("copies"),
        "rows_kept": count("*"),
        "repeated_shots": count_if(duplicate_count > 0),
        "goals_removed": F.sum(when(is_goal(), duplicate_count).otherwise(0)),
        "games_affected": F.max((duplicate_count > 0).cast("int")),
    }
    per_game = deduplicated.groupBy("season", "game_id").agg(
        *(c.alias(name) for name, c in metrics.items())
    )
    return per_game.groupBy("season").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def profile_shots(shots: DataFrame) -> DataFrame:
    """Count rows, distinct shots and distinct game ids per season and event.

    Each task holds a counter per id block it processes, so the task count scales with the input to bound task memory.
    """
    # Each shot belongs to one game, so distinct shot counts are additive across games and id blocks.
    block_counts = shots.groupBy("season", "event", "game_id", id_block("shotID")).agg(
        count("*").alias("n_rows"), count_distinct_in_block("shotID").alias("n_shots")
    )
    totals = block_counts.groupBy("season", "event").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_shots").alias("n_shots"),
        count_distinct("game_id").alias("n_game_ids"),
    )
    spark = shots.sparkSession
    with using_settings(spark, small_split_settings(spark)):
        with using_settings(
            spark, small_shuffle_settings(spark, shots.count() // SHOTS_PER_TASK + 1)
        ):
            return materialize(totals)
