"""Apply corrections (late inserts, updates and deletes) to the shot archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct

from rinkledger.functions.shots import is_goal
from rinkledger.hockey.games import game_results, build_goal_log
from rinkledger.operators.copies import split_duplicate_candidates
from rinkledger.operators.joins import broadcast_if_small, null_safe_join
from rinkledger.operators.ranking import first_per_group
from rinkledger.sources.schemas import SHOTS_SCHEMA
from rinkledger.storage.tables import KeyedTable, id_range_partition_expr

UPSERT = "UPSERT"
DELETE = "DELETE"
SHOTS_PER_RANGE = 1 << 18
_PRECEDENCE_COLUMNS = ("issued_at", "correction_id")


def filter_effective_corrections(corrections: DataFrame) -> DataFrame:
    """Keep only upserts and deletes; any other operation is informational."""
    return corrections.filter(col("op").isin(UPSERT, DELETE))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest effective correction for each shot by issue time, regardless of arrival order."""
    return first_per_group(
        filter_effective_corrections(corrections),
        ["shotID"],
        [desc(name) for name in _PRECEDENCE_COLUMNS],
    )


def stream_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Streaming version of `get_latest_corrections`. State keeps the latest per shot, so older ones are ignored."""
    payload = struct(
        *_PRECEDENCE_COLUMNS, "op", *(name for name in SHOTS_SCHEMA if name != "shotID")
    )
    latest = (
        filter_effective_corrections(corrections)
        .groupBy("shotID")
        .agg(F.max(payload).alias("latest"))
    )
    return latest.select("shotID", "latest.*")


def corrected_shots(shots: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes to `shots`. Duplicates of uncorrected shots are preserved."""
    corrected_ids = broadcast_if_small(
        filter_effective_corrections(corrections).select("shotID").distinct()
    )
    upserts = (
        get_latest_corrections(corrections)
        .filter(col("op") == UPSERT)
        .select(*shots.columns)
    )
    return null_safe_join(shots, corrected_ids, ["shotID"], "left_anti").unionByName(
        upserts
    )


def compute_deduplicated_results(shots: DataFrame) -> DataFrame:
    """Compute game results from deduplicated shots."""
    return game_results(build_goal_log(shots))


class ShotArchive:
    """The `archive` table: deduplicated shots, partitioned by id range and updated by corrections."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/archive",
            ["shotID"],
            id_range_partition_expr("shotID", SHOTS_PER_RANGE),
        )

    def load(self, shots: DataFrame, fingerprint: str) -> None:
        """Initialize from the uncorrected shots, unless already loaded from files with this fingerprint."""
        if self.table.version().built_from == fingerprint:
            return
        null_correction_id = lit(None).cast("bigint").alias("correction_id")
        unique, deduplicated = (
            df.select(*SHOTS_SCHEMA, null_correction_id)
            for df in split_duplicate_candidates(shots.select(*SHOTS_SCHEMA), "shotID")
        )
        self.table.load(unique, deduplicated, fingerprint)

    def apply(
        self, latest: DataFrame, batch_id: int | None = None, materialized: bool = False
    ) -> None:
        """Upsert or delete shots. `latest` must contain only the latest correction for each shot."""
        self.table.merge(
            latest,
            delete_when=col("op") == DELETE,
            batch=batch_id,
            materialized=materialized,
        )

    def shots(self) -> DataFrame:
        """Return the current shots, each with the `correction_id` that last wrote it, if any."""
        return self.table.read()

    def game_summary(self) -> DataFrame:
        """Return shot, goal and corrected shot counts and the last shot time per season and game id."""
        return (
            self.shots()
            .groupBy("season", "game_id")
            .agg(
                count("*").alias("n_shots"),
                count_if(is_goal()).alias("n_goals"),
                count("correction_id").alias("corrected_shots"),
                F.max("time").alias("last_time"),
            )
        )
