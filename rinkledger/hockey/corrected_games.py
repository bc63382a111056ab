"""Apply corrections to game results: incremental refresh of the stored table, and versioned result history.

Both use `shot_sets` instead of individual shots, so the archive is scanned once and aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    col,
    desc,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rinkledger.functions.shots import GAME_KEY, is_goal
from rinkledger.hockey.corrections import (
    UPSERT,
    filter_effective_corrections,
    get_latest_corrections,
)
from rinkledger.hockey.games import (
    RESULT_INPUT_COLUMNS,
    SCORE_COLUMNS,
    game_results,
    build_goal_log,
)
from rinkledger.hockey.league_store import GAME_RANGES
from rinkledger.operators.copies import id_bit, id_block
from rinkledger.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    build_key_filter,
)
from rinkledger.operators.ranking import first_per_group
from rinkledger.storage.tables import KeyedTable, Table
from rinkledger.storage.workspace import materialize


def shot_sets(shots: DataFrame) -> DataFrame:
    """Build the goal log per `block` of 64 ids, with a `members` bitmap of the shots aggregated into each row."""
    shots_with_block = shots.withColumn("block", id_block("shotID"))
    return build_goal_log(
        shots_with_block, bit_or(id_bit("shotID")).alias("members"), by=["block"]
    ).drop("copies", "shotID")


class CorrectedGames:
    """The `corrected_games` table: game results from deduplicated shots with the latest corrections applied.

    The archive's `shot_sets` and the `applied_corrections` ids are stored alongside it, so a refresh reads those
    instead of the archive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/corrected_games", GAME_KEY, GAME_RANGES
        )
        self._sets = Table(spark, f"{folder}/shot_sets")
        self._applied = Table(spark, f"{folder}/applied_corrections")

    def load(self, shots: DataFrame, fingerprint: str) -> None:
        """Initialize from the uncorrected shots, unless already loaded from files with this fingerprint."""
        self._sets.build(lambda: shot_sets(shots), fingerprint)
        load_version = f"load {self._sets.version().epoch}"
        self._applied.build(
            lambda: shots.sparkSession.range(0).toDF("correction_id"), load_version
        )
        self.table.build(lambda: game_results(self._sets.read()), load_version)

    def refresh(self, corrections: DataFrame) -> DataFrame:
        """Apply new corrections and return the results that changed.

        `corrections` must be the full history. Only games that a newly corrected shot originally belonged to or was
        ever assigned to are recomputed.
        """
        effective = filter_effective_corrections(corrections).drop("note")
        unapplied = null_safe_join(
            effective, self._applied.read(), ["correction_id"], "left_anti"
        )
        unapplied_ids = materialize(
            unapplied.select("correction_id", "shotID").distinct()
        )
        source_games = _join_id_bitmaps(
            self._sets.read(), unapplied_ids, "inner"
        ).filter("members & ids <> 0")
        target_games = null_safe_join(effective, unapplied_ids, ["shotID"], "left_semi")
        filter_affected = build_key_filter(
            source_games.select(*GAME_KEY).union(target_games.select(*GAME_KEY)),
            GAME_KEY,
        )

        archived = _join_id_bitmaps(
            filter_affected(self._sets.read()), effective, "left"
        ).filter("members & ~coalesce(ids, 0) <> 0")
        upserts = filter_affected(
            get_latest_corrections(effective).filter(col("op") == UPSERT)
        )
        new_results = game_results(
            archived.select(*RESULT_INPUT_COLUMNS).union(
                upserts.select(*RESULT_INPUT_COLUMNS)
            )
        )
        changes = materialize(
            diff_results(filter_affected(self.table.read()), new_results)
        )

        updates = changes.withColumnsRenamed(
            {f"new_{name}": name for name in SCORE_COLUMNS}
        )
        self.table.merge(updates, delete_when=col("change") == "removed")
        # Mark corrections as applied only after the merge, so a failure in between just reapplies them on retry.
        if not unapplied_ids.isEmpty():
            self._applied.append(unapplied_ids.select("correction_id"))
        return changes


def diff_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return games that were added, removed or changed between two result tables, with old and new scores."""
    old_cols, new_cols = (
        [f"{prefix}_{name}" for name in SCORE_COLUMNS] for prefix in ("old", "new")
    )
    combined = before.withColumnsRenamed(
        dict(zip(SCORE_COLUMNS, old_cols))
    ).unionByName(
        after.withColumnsRenamed(dict(zip(SCORE_COLUMNS, new_cols))),
        allowMissingColumns=True,
    )
    change_type = (
        when(isnull(old_cols[0]), "added")
        .when(isnull(new_cols[0]), "removed")
        .when(struct(*old_cols) != struct(*new_cols), "changed")
    )
    return (
        combined.groupBy(*GAME_KEY)
        .agg(*(F.max(name).alias(name) for name in old_cols + new_cols))
        .select(*GAME_KEY, change_type.alias("change"), *old_cols, *new_cols)
        .filter("change IS NOT NULL")
    )


def result_history(shots: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 score history: one row per game and validity interval, numbered by `version`.

    `valid_from` is inclusive and null for the original archive state. `valid_to` is exclusive and null if current.
    """
    deltas = _compute_game_deltas(shots, corrections)
    # A game has one delta per correction timestamp, so window partitions stay small.
    game_window = Window.partitionBy(*GAME_KEY).orderBy(asc_nulls_first("valid_from"))
    running_totals = {
        name: F.sum(f"{name}_step").over(game_window)
        for name in ("shots", "homeGoals", "awayGoals")
    }
    is_added_or_removed = (col("shots") > 0) != (col("shots") > col("shots_step"))
    return (
        deltas.withColumns(running_totals)
        .filter(
            is_added_or_removed
            | (col("homeGoals_step") != 0)
            | (col("awayGoals_step") != 0)
        )
        .withColumn("valid_to", lead("valid_from").over(game_window))
        .filter("shots > 0")
        .withColumn("version", row_number().over(game_window))
        .select(
            *GAME_KEY, "version", "valid_from", "valid_to", "homeGoals", "awayGoals"
        )
    )


def _compute_game_deltas(shots: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute shot and goal count deltas per game and timestamp. The archive baseline has a null timestamp."""

    def to_deltas(df: DataFrame, timestamp: Column, delta: Column) -> DataFrame:
        return df.select(
            *GAME_KEY,
            "team",
            "event",
            timestamp.alias("valid_from"),
            delta.cast("bigint").alias("count"),
        )

    effective = filter_effective_corrections(corrections).select(
        "shotID", "issued_at", "correction_id", "op", *RESULT_INPUT_COLUMNS
    )
    deduplicated = first_per_group(
        effective, ["shotID", "issued_at"], [desc("correction_id")]
    )
    next_issued_at = lead("issued_at").over(
        Window.partitionBy("shotID").orderBy("issued_at")
    )
    versions = materialize(
        deduplicated.withColumn("until", next_issued_at).filter(col("op") == UPSERT)
    )
    first_corrections = (
        effective.groupBy("shotID")
        .agg(F.min("issued_at").alias("until"))
        .withColumn("block", id_block("shotID"))
    )
    archived = materialize(shot_sets(shots))
    superseded = null_safe_join(archived, first_corrections, ["block"]).filter(
        col("members").bitwiseAND(id_bit("shotID")) != 0
    )
    return (
        to_deltas(archived, lit(None).cast("timestamp"), bit_count("members"))
        .union(to_deltas(superseded, col("until"), lit(-1)))
        .union(to_deltas(versions, col("issued_at"), lit(1)))
        .union(to_deltas(versions.filter("until IS NOT NULL"), col("until"), lit(-1)))
        .groupBy(*GAME_KEY, "valid_from")
        .agg(
            F.sum("count").alias("shots_step"),
            F.sum(when(is_goal("HOME"), col("count")).otherwise(0)).alias(
                "homeGoals_step"
            ),
            F.sum(when(is_goal("AWAY"), col("count")).otherwise(0)).alias(
                "awayGoals_step"
            ),
        )
    )


def _join_id_bitmaps(sets: DataFrame, shots: DataFrame, how: str) -> DataFrame:
    """Join shot sets to a per-block bitmap, `ids`, of the shot ids in `shots`."""
    id_bitmaps = shots.groupBy(id_block("shotID").alias("block")).agg(
        bit_or(id_bit("shotID")).alias("ids")
    )
    return null_safe_join(sets, broadcast_if_small(id_bitmaps), ["block"], how)
