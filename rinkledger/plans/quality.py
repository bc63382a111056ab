"""Data quality checks and audits for the shot log and the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from rinkledger.hockey import audits, feed_health, quality, repair
from rinkledger.operators.copies import deduplicate_with_counts
from rinkledger.operators.profiles import profile_columns
from rinkledger.plans.inputs import read_shots
from rinkledger.sources.parquet import read_table
from rinkledger.storage.tables import Table
from rinkledger.storage.workspace import output_folder


def shots_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid shots, quarantine invalid ones, and return all rule violations.

    Rows go to the `status=valid` and `status=quarantined` partitions of the `checked_shots` table.
    Both are written in a single pass and committed atomically, so every row is in exactly one of them.
    """
    checked_table = Table(
        spark,
        f"{output_folder(spark, output_dir)}/checked_shots",
        partition_by="status",
    )
    checked_table.write(quality.validate(read_table(spark, data_dir, "shots")))
    return quality.get_rule_violations(
        checked_table.read().filter(col("status") == quality.QUARANTINED)
    )


def shots_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated shots to `distinct_shots` and summarize the removed duplicates per season."""
    distinct_table = Table(spark, f"{output_folder(spark, output_dir)}/distinct_shots")
    distinct_table.write(
        deduplicate_with_counts(read_table(spark, data_dir, "shots"), "shotID")
    )
    return quality.summarize_duplicates(distinct_table.read())


def shots_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shot log column by season: null count, distinct count, range and mode."""
    return profile_columns(read_table(spark, data_dir, "shots"), by="season")


def shots_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate shots, fix spellings, game identities and missing times, and write them to `repaired_shots`.

    The other shot jobs accept that table's path as input. `repair_log` records every changed value.
    """
    output_path = output_folder(spark, output_dir)
    table = Table(spark, f"{output_path}/repaired_shots", partition_by="season")
    table.write(repair.repair_shots(read_table(spark, data_dir, "shots")))
    # Unchanged shots are stored in separate files, which this filter skips using file statistics.
    Table(spark, f"{output_path}/repair_log").write(
        table.read().filter("repaired").select("shotID", inline("changes"))
    )
    return table.read().drop("changes")


def game_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game IDs that count as multiple games because their shots have conflicting teams or playoff flags."""
    return audits.find_identity_conflicts(read_shots(spark, data_dir, "shotID"))


def missing_goal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose scoreboard includes goals missing from the shot log."""
    return audits.missing_goals(
        read_shots(spark, data_dir, "shotID", "homeTeamGoals", "awayTeamGoals")
    )


def impossible_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose result violates the rules of play or contradicts the recorded winner."""
    return audits.find_invalid_results(read_shots(spark, data_dir, "homeTeamWon"))


def feed_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live feed messages per day that arrived on time, late, or with missing or invalid timestamps."""
    return feed_health.summarize_daily_latency(
        read_table(spark, data_dir, "shot_feed", ["received_at", "shot_at"])
    )
