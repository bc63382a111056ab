"""Streaming jobs.

Each job processes the available files, `files_per_batch` per micro-batch, and returns its output table.
A rerun with the same `output_dir` processes only new files. Set `poll_seconds` to keep the job running.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkledger.functions.shots import GAME_KEY
from rinkledger.hockey.corrections import ShotArchive, stream_latest_corrections
from rinkledger.hockey.games import game_results
from rinkledger.sales import publishers
from rinkledger.sources.parquet import read_table, stream_table, table_fingerprint
from rinkledger.storage.tables import id_range_partition_expr
from rinkledger.storage.workspace import output_folder
from rinkledger.streaming import ingest, live_standings, replies, tempo
from rinkledger.streaming.runner import StreamRun


def stream_game_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the `games` table as shot files arrive."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/game_results", poll_seconds)
    games = game_results(stream_table(spark, data_dir, "shots", files_per_batch))
    return run.keep_current(games, "games", key=GAME_KEY).read()


def stream_publisher_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the yearly `publisher_totals` table as sales files arrive."""
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/publisher_totals", poll_seconds
    )
    sales = publishers.filter_by_period(
        stream_table(spark, data_dir, "game_sales", files_per_batch)
    )
    totals = publishers.round_totals(
        publishers.yearly_totals(publishers.cast_sales_to_decimal(sales))
    )
    return run.keep_current(
        totals,
        "publisher_totals",
        key=["Publisher", "Year"],
        ranges=id_range_partition_expr("Year", 1),
    ).read()


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge corrections into the `archive` table as they arrive and return a per-game summary.

    If the `shots` files have changed, the archive is reloaded and all corrections are replayed.
    """
    job_dir = f"{output_folder(spark, output_dir)}/corrections_upsert"
    corrections = stream_table(spark, data_dir, "shot_corrections", files_per_batch)
    archive = ShotArchive(spark, job_dir)
    archive.load(
        read_table(spark, data_dir, "shots"),
        table_fingerprint(spark, data_dir, "shots"),
    )
    run = StreamRun(f"{job_dir}/load-{archive.table.version().epoch}", poll_seconds)
    run.for_each_update(
        stream_latest_corrections(corrections),
        partial(archive.apply, materialized=True),
    )
    return archive.game_summary()


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest the live feed, deduplicating redelivered messages and quarantining invalid ones."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/feed_ingest", poll_seconds)
    return ingest.ingest_feed(
        stream_table(spark, data_dir, "shot_feed", files_per_batch), run
    ).read()


def stream_live_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the current season's standings from the live feed, applying shot revisions."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/live_standings", poll_seconds)
    feed = stream_table(spark, data_dir, "shot_feed", files_per_batch)
    return live_standings.maintain_standings(feed, run).read()


def stream_shot_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count shots and goals per live game in ten-minute sliding windows. Late messages are counted separately."""
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/shot_rate_windows", poll_seconds
    )
    return tempo.maintain_shot_rates(
        stream_table(spark, data_dir, "shot_feed", files_per_batch), run
    ).read()


def stream_play_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each live game's shots, starting a new session after a gap of more than ten minutes."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/play_sessions", poll_seconds)
    return tempo.maintain_play_sessions(
        stream_table(spark, data_dir, "shot_feed", files_per_batch), run
    ).read()


def stream_quick_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Find goals in the live feed that are followed by an opponent's goal within five minutes."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/quick_replies", poll_seconds)
    feed = stream_table(spark, data_dir, "shot_feed", files_per_batch)
    return replies.maintain_quick_replies(feed, run).read()
