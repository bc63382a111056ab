"""Repair invalid or inconsistent values in the shot log using only data from the log itself."""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    size,
    struct,
    translate,
    trim,
    when,
)

from rinkledger.functions.shots import EVENTS, PERIOD_SECONDS, SIDES, ZONES
from rinkledger.operators.copies import deduplicate
from rinkledger.operators.joins import null_safe_join, build_key_splitter
from rinkledger.sources.schemas import SHOTS_SCHEMA
from rinkledger.storage.workspace import materialize_as_parquet

_GAME_KEY = ["season", "game_id"]
_IDENTITY_COLUMNS = ["homeTeamCode", "awayTeamCode", "isPlayOffGame", "homeTeamWon"]
_VARIANT_KEY = [*_GAME_KEY, *_IDENTITY_COLUMNS]
_CANONICAL_VALUES = {"team": SIDES, "location": ZONES, "event": EVENTS}
# Split each game into runs of at most 2 ** 16 consecutive ids to bound the size of window partitions.
_RUN_BITS = 16


def repair_shots(shots: DataFrame) -> DataFrame:
    """Deduplicate and repair shots, adding a `repaired` flag and `changes` (column, old and new value as strings).

    Side, event and zone are normalized to their canonical spelling, or set to null. All shots with the same season and
    game id get that game's most frequent teams, playoff flag and winner. A null or negative time is forward-filled from
    the last shot with a valid time, and a null or non-positive period is derived from the time. Repair is idempotent.

    Repair candidates are materialized separately, while the remaining shots pass through unchanged in their own
    tasks. Only shots that may need values from other rows of their game are shuffled.
    """
    deduplicated = deduplicate(shots.select(*SHOTS_SCHEMA), "shotID", reread=True)
    minority_variants = materialize_as_parquet(_find_minority_variants(deduplicated))
    split_by_variant = build_key_splitter(minority_variants, _VARIANT_KEY)
    keyed_shots = deduplicated.dropna(subset=["shotID", *_GAME_KEY])
    candidates, clean_shots = split_by_variant(keyed_shots, also=_has_invalid_value())
    candidates = materialize_as_parquet(candidates)

    possible_conflicts, consistent_shots = split_by_variant(
        candidates.filter("time >= 0").withColumn("new_time", col("time"))
    )
    resolved = null_safe_join(
        possible_conflicts.unionByName(_impute_missing_times(candidates, keyed_shots)),
        minority_variants,
        _VARIANT_KEY,
        "left",
    )
    enriched = resolved.unionByName(consistent_shots, allowMissingColumns=True)
    derived_period = (
        when(col("new_time") == 0, 1)
        .otherwise(ceil(col("new_time") / PERIOD_SECONDS))
        .cast("int")
    )
    repairs = {
        **{
            name: when(col("outvoted"), col(f"new_{name}")).otherwise(col(name))
            for name in _IDENTITY_COLUMNS
        },
        "time": col("new_time"),
        "period": when(col("period") >= 1, col("period")).otherwise(derived_period),
        **{
            name: _normalize_spelling(name, values)
            for name, values in _CANONICAL_VALUES.items()
        },
    }
    changes = concat(
        *(_build_change_entry(name, new_value) for name, new_value in repairs.items())
    )
    repaired = enriched.select(
        *(repairs.get(name, col(name)).alias(name) for name in SHOTS_SCHEMA),
        changes.alias("changes"),
    )
    all_shots = clean_shots.withColumn("changes", array()).unionByName(repaired)
    return all_shots.select(
        *SHOTS_SCHEMA, (size("changes") > 0).alias("repaired"), "changes"
    )


def _valid_time() -> Column:
    return when(col("time") >= 0, col("time"))


def _has_invalid_value() -> Column:
    """Return a condition matching shots that need repair regardless of their game's identity columns."""
    invalid_time_or_period = (
        _valid_time().isNull() | isnull("period") | (col("period") < 1)
    )
    non_canonical_checks = (
        isnotnull(name) & ~col(name).isin(*values)
        for name, values in _CANONICAL_VALUES.items()
    )
    return reduce(operator.or_, non_canonical_checks, invalid_time_or_period)


def _find_minority_variants(shots: DataFrame) -> DataFrame:
    """Return identity variants that differ from their game's most frequent values (`outvoted`), with replacement values."""
    vote_aggs = count("*").alias("votes"), F.min("shotID").alias("lowest")
    variants = materialize_as_parquet(shots.groupBy(*_VARIANT_KEY).agg(*vote_aggs))
    is_minority = expr(
        " OR ".join(f"NOT {name} <=> new_{name}" for name in _IDENTITY_COLUMNS)
    )
    flagged = null_safe_join(
        variants.select(*_VARIANT_KEY), _resolve_game_identities(variants), _GAME_KEY
    ).withColumn("outvoted", is_minority)
    return flagged.filter("outvoted")


def _impute_missing_times(candidates: DataFrame, shots: DataFrame) -> DataFrame:
    """Return `candidates` without a valid time, with a forward-filled `new_time`. Reads only keys and times from `shots`."""
    untimed_shots = candidates.filter(_valid_time().isNull())
    same_game_shots, _ = build_key_splitter(untimed_shots, _GAME_KEY)(
        shots.filter("time >= 0")
    )
    key_columns = *_GAME_KEY, shiftright("shotID", _RUN_BITS).alias("run"), "shotID"
    gaps = untimed_shots.select(*key_columns, struct(*SHOTS_SCHEMA).alias("untimed"))
    timeline = same_game_shots.select(*key_columns, "time").unionByName(
        gaps, allowMissingColumns=True
    )
    run_window = Window.partitionBy(*_GAME_KEY, "run").orderBy("shotID")
    filled_time = last("time", ignorenulls=True).over(
        run_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumns(
        {"time": filled_time, "ends_run": lead("shotID").over(run_window).isNull()}
    )
    # After the forward fill, a run's last row holds its last valid time, which is all that later runs need.
    gaps_and_run_ends = materialize_as_parquet(
        filled.filter("untimed IS NOT NULL OR ends_run")
    )
    imputed = gaps_and_run_ends.filter("untimed IS NOT NULL").join(
        _forward_fill_run_times(gaps_and_run_ends), [*_GAME_KEY, "run"]
    )
    return imputed.select(
        "untimed.*", coalesce("time", "time_before").alias("new_time")
    )


def _forward_fill_run_times(shots: DataFrame) -> DataFrame:
    """For each run of a game, return the last valid time from the preceding runs."""
    last_time = max_by("time", when(_valid_time().isNotNull(), col("shotID"))).alias(
        "last_time"
    )
    preceding_window = (
        Window.partitionBy(*_GAME_KEY)
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = shots.groupBy(*_GAME_KEY, "run").agg(last_time)
    return runs.select(
        *_GAME_KEY,
        "run",
        last("last_time", ignorenulls=True).over(preceding_window).alias("time_before"),
    )


def _resolve_game_identities(variants: DataFrame) -> DataFrame:
    """Select each game's most frequent team pair, playoff flag and winner independently, breaking ties by lowest shot id."""
    stack_expr = """stack(3,
        homeTeamCode, awayTeamCode, NULL, NULL,
        NULL, NULL, if(isPlayOffGame IN (0, 1), isPlayOffGame, NULL), NULL,
        NULL, NULL, NULL, if(homeTeamWon IN (0, 1), homeTeamWon, NULL)
    ) AS (homeTeamCode, awayTeamCode, isPlayOffGame, homeTeamWon)"""
    sort_key = struct(-F.sum("votes"), F.min("lowest")).alias("standing")
    vote_counts = (
        variants.selectExpr(*_GAME_KEY, "votes", "lowest", stack_expr)
        .groupBy(*_GAME_KEY, *_IDENTITY_COLUMNS)
        .agg(sort_key)
    )
    return vote_counts.groupBy(*_GAME_KEY).agg(
        *(
            min_by(name, when(isnotnull(name), col("standing"))).alias(f"new_{name}")
            for name in _IDENTITY_COLUMNS
        )
    )


def _normalize_spelling(name: str, canonical_values: Sequence[str]) -> Column:
    uppercased = translate(trim(name), string.ascii_lowercase, string.ascii_uppercase)
    normalized = coalesce(
        *(when(uppercased == value.upper(), value) for value in canonical_values)
    )
    return when(col(name).isin(*canonical_values), col(name)).otherwise(normalized)


def _build_change_entry(name: str, new_value: Column) -> Column:
    entry = struct(lit(name), col(name), new_value).cast(
        "struct<column:string,old_value:string,new_value:string>"
    )
    return when(new_value.eqNullSafe(col(name)), array()).otherwise(array(entry))
