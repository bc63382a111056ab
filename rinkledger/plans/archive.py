"""Jobs that write the shot archive and its result tables, and apply corrections to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rinkledger.hockey.corrected_games import CorrectedGames, result_history
from rinkledger.hockey.corrections import (
    ShotArchive,
    corrected_shots,
    compute_deduplicated_results,
    get_latest_corrections,
)
from rinkledger.hockey.league_store import build_league_tables
from rinkledger.hockey.live_season import close_season
from rinkledger.hockey.quality import profile_shots
from rinkledger.hockey.standings import standings
from rinkledger.operators.totals import row_counts
from rinkledger.plans.inputs import read_games, read_shots
from rinkledger.plans.league import LATEST_SEASON
from rinkledger.plans.reporting import log
from rinkledger.sources.parquet import read_table, table_fingerprint
from rinkledger.storage.tables import StaleTableError, Table
from rinkledger.storage.workspace import output_folder


def shots_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the shot log's schema, write all rows to `shots` partitioned by season, and profile the output."""
    table = Table(
        spark, f"{output_folder(spark, output_dir)}/shots", partition_by="season"
    )
    write_metrics = Observation()
    table.write(
        read_table(spark, data_dir, "shots").observe(
            write_metrics, count("*").alias("rows")
        )
    )
    log.info("%d shot rows", write_metrics.get["rows"])
    return profile_shots(table.read())


def league_tables_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all league tables, resuming any interrupted run, and return their row counts."""
    shots = read_shots(spark, data_dir)
    tables = build_league_tables(
        shots,
        output_folder(spark, output_dir),
        table_fingerprint(spark, data_dir, "shots"),
    )
    return row_counts({"shots": shots, **tables})


def shot_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving, updated and deleted shots into the `archive` table, and return its shots."""
    archive = ShotArchive(spark, output_folder(spark, output_dir))
    archive.load(
        read_table(spark, data_dir, "shots"),
        table_fingerprint(spark, data_dir, "shots"),
    )
    archive.apply(
        get_latest_corrections(read_table(spark, data_dir, "shot_corrections"))
    )
    return archive.shots()


def games_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the rows of `corrected_games` affected by corrections, and return the results that changed."""
    games = CorrectedGames(spark, output_folder(spark, output_dir))
    games.load(
        read_shots(spark, data_dir, "shotID"),
        table_fingerprint(spark, data_dir, "shots"),
    )
    return games.refresh(read_table(spark, data_dir, "shot_corrections"))


def standings_season_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = LATEST_SEASON,
    rebuild: bool = False,
) -> DataFrame:
    """Overwrite one season partition of `season_standings` with corrected standings, and return all seasons.

    Other partitions are left unchanged. If the `shots` files have changed since those were written, they may be stale,
    so the job fails unless `rebuild` is set, in which case they are rebuilt without corrections.
    """
    table = Table(
        spark,
        f"{output_folder(spark, output_dir)}/season_standings",
        partition_by="season",
    )
    fingerprint = table_fingerprint(spark, data_dir, "shots")
    if table.exists() and table.version().built_from != fingerprint and not rebuild:
        raise StaleTableError(
            f"{table.path} was built from other shot files; run with rebuild to store all seasons anew"
        )
    table.build(
        lambda: standings(read_games(spark, data_dir)).hint("rebalance", "season"),
        fingerprint,
    )
    shots = corrected_shots(
        read_shots(spark, data_dir, "shotID"),
        read_table(spark, data_dir, "shot_corrections"),
    )
    table.replace_partition(season, standings(compute_deduplicated_results(shots)))
    return table.read()


def live_season_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shots_path: str | None = None,
) -> DataFrame:
    """Close the live season by adding the latest version of each shot in the feed to the `season_archive` table."""
    archive = Table(
        spark,
        f"{output_folder(spark, output_dir)}/season_archive",
        partition_by="season",
    )
    source_dir = shots_path or data_dir
    shots = read_table(spark, source_dir, "shots")
    feed = read_table(spark, data_dir, "shot_feed")
    close_season(archive, shots, table_fingerprint(spark, source_dir, "shots"), feed)
    return archive.read()


def game_result_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shots_path: str | None = None,
) -> DataFrame:
    """Write and return `result_history`, the SCD Type 2 history of each game's score as corrections were issued."""
    shots = read_shots(spark, shots_path or data_dir, "shotID")
    table = Table(spark, f"{output_folder(spark, output_dir)}/result_history")
    table.write(result_history(shots, read_table(spark, data_dir, "shot_corrections")))
    return table.read()
