"""Single-pass estimates over the whole shot log, built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from rinkledger.functions.shots import has_known_event
from rinkledger.storage.workspace import materialize

# 2^14 hashes per sketch: exact up to that count, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# Merge the scan tasks' sketches in this many groups first, so no single task has to merge all of them.
_MERGE_GROUPS = 256
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_season_cardinalities(shots: DataFrame) -> DataFrame:
    """Estimate distinct shots, games, teams and pairings per season, plus a grand total row with a null season.

    Theta sketches keep the smallest hashes, so neither duplicates nor row order affect an estimate.
    """
    home = col("homeTeamCode")
    away = col("awayTeamCode")

    def build_sketch(*key_columns: Column | str) -> Column:
        return theta_sketch_agg(xxhash64(*key_columns), _SKETCH_BITS)

    sketches = {
        "est_shots": build_sketch("shotID"),
        "est_games": build_sketch("season", "game_id"),
        "est_teams": theta_union(build_sketch(home), build_sketch(away), _SKETCH_BITS),
        "est_pairings": build_sketch(least(home, away), greatest(home, away)),
    }
    merge_aggs = [coalesce(F.sum("n_rows"), lit(0)).alias("n_rows")]
    merge_aggs += [theta_union_agg(name, _SKETCH_BITS).alias(name) for name in sketches]
    per_season = materialize(
        shots.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("season", "merge_group")
        .agg(
            count("*").alias("n_rows"),
            *(column.alias(name) for name, column in sketches.items()),
        )
        .groupBy("season")
        .agg(*merge_aggs)
    )
    return per_season.unionByName(
        per_season.agg(*merge_aggs), allowMissingColumns=True
    ).withColumns({name: theta_sketch_estimate(name) for name in sketches})


def estimate_shot_time_quantiles(shots: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate shot time quantiles per season and event, with a relative rank error of at most 1/`accuracy`."""
    quantiles = percentile_approx("time", list(_QUANTILES.values()), accuracy)
    return (
        shots.filter(has_known_event() & col("time").isNotNull())
        .groupBy("season", "event")
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
