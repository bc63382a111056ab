"""Tests for stored table contents, job idempotency and recovery from interrupted runs."""

from unittest import mock

import pytest

from rinkledger.hockey import corrected_games, quality
from rinkledger.hockey.corrections import corrected_shots, compute_deduplicated_results
from rinkledger.operators import joins
from rinkledger.operators.copies import deduplicate_with_counts
from rinkledger.plans import archive
from rinkledger.plans.catalog import JOBS
from rinkledger.plans.quality import shots_deduplicate, shots_validation
from rinkledger.sources.parquet import read_table
from rinkledger.sources.schemas import SHOTS_SCHEMA
from rinkledger.storage.tables import StaleTableError, open_table
from rinkledger.storage.workspace import materialize
from tests.rough_data import generate_dirty_tables
from tests.support import (
    SimulatedInterruption,
    assert_matches_sql,
    at,
    make_correction,
    append_table_file,
    make_df,
    make_game_shots,
    goal,
    make_feed_message,
    collect_sorted_rows,
    make_shot,
    stop_at_commit,
    task_metrics,
    write_tables,
)


def test_shots_load_is_idempotent(spark, rough_dir, tmp_path):
    for _ in range(2):
        archive.shots_load(spark, rough_dir, str(tmp_path))
    assert collect_sorted_rows(
        open_table(spark, f"{tmp_path}/shots").read()
    ) == collect_sorted_rows(read_table(spark, rough_dir, "shots"))


def test_every_row_is_either_valid_or_quarantined(spark, rough_dir, tmp_path):
    shots_validation(spark, rough_dir, str(tmp_path))
    validated_df = open_table(spark, f"{tmp_path}/checked_shots").read()
    assert collect_sorted_rows(validated_df, *SHOTS_SCHEMA) == collect_sorted_rows(
        read_table(spark, rough_dir, "shots")
    )
    statuses_df = validated_df.selectExpr(
        "status", "broken_rules IS NOT NULL"
    ).distinct()
    assert collect_sorted_rows(statuses_df) == [("quarantined", True), ("valid", False)]


def test_deduplication_is_idempotent(spark, rough_dir, tmp_path):
    shots_deduplicate(spark, rough_dir, str(tmp_path))
    deduplicated_df = (
        open_table(spark, f"{tmp_path}/distinct_shots").read().select(*SHOTS_SCHEMA)
    )
    assert set(collect_sorted_rows(deduplicated_df)) == set(
        collect_sorted_rows(read_table(spark, rough_dir, "shots"))
    )
    assert (
        collect_sorted_rows(
            quality.summarize_duplicates(
                deduplicate_with_counts(deduplicated_df, "shotID")
            ).filter("rows_in <> rows_kept")
        )
        == []
    )


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        ("league_tables_build", 1),
        ("league_tables_build", 4),
        ("shot_corrections_merge", 1),
        ("shot_corrections_merge", 2),
        ("live_season_archive", 1),
        ("shots_repair", 2),
        ("standings_season_reload", 2),
        ("sales_upsert", 2),
    ],
)
def test_interrupted_job_recovers_and_is_idempotent(
    spark, rough_dir, tmp_path, job, commit
):
    with stop_at_commit(commit), pytest.raises(SimulatedInterruption):
        JOBS[job](spark, rough_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(JOBS[job](spark, rough_dir, str(tmp_path)), job, rough_dir)


def test_league_tables_are_rebuilt_only_when_shots_change(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", shots=make_game_shots(1, "AAA", "BBB", [5])
    )
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        archive.league_tables_build(spark, data_dir, output_dir)
    assert open_table(spark, f"{output_dir}/games").version().number == 1
    append_table_file(data_dir, "shots", make_game_shots(2, "AAA", "CCC", [5]))
    assert_matches_sql(
        archive.league_tables_build(spark, data_dir, output_dir),
        "league_tables_build",
        data_dir,
    )


@pytest.mark.parametrize("commit", [2, 4, 5])
def test_resumed_refresh_matches_full_rebuild_and_is_idempotent(
    spark, rough_dir, tmp_path, commit
):
    shots_df, corrections_df = (
        read_table(spark, rough_dir, name) for name in ("shots", "shot_corrections")
    )
    expected_rows = collect_sorted_rows(
        compute_deduplicated_results(corrected_shots(shots_df, corrections_df))
    )
    with stop_at_commit(commit), pytest.raises(SimulatedInterruption):
        archive.games_incremental_refresh(spark, rough_dir, str(tmp_path))
    # The fourth commit updates the games table.
    assert bool(
        collect_sorted_rows(
            archive.games_incremental_refresh(spark, rough_dir, str(tmp_path))
        )
    ) == (commit <= 4)
    games_table = open_table(spark, f"{tmp_path}/corrected_games")
    assert collect_sorted_rows(games_table.read()) == expected_rows
    assert (
        collect_sorted_rows(
            archive.games_incremental_refresh(spark, rough_dir, str(tmp_path))
        )
        == []
    )
    assert collect_sorted_rows(games_table.read()) == expected_rows


def test_reassigning_shot_twice_leaves_no_stale_games(spark, tmp_path):
    reassigned_goal = goal(game_id=1)
    data_dir = write_tables(tmp_path / "in", shots=[reassigned_goal])
    for game_id in (2, 3):
        append_table_file(
            data_dir,
            "shot_corrections",
            [
                make_correction(
                    "UPSERT", reassigned_goal, issued=game_id, game_id=game_id
                )
            ],
        )
        changes_df = archive.games_incremental_refresh(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert collect_sorted_rows(changes_df, "game_id", "change") == [
            (game_id - 1, "removed"),
            (game_id, "added"),
        ]


def test_refresh_aggregates_only_games_affected_by_new_corrections(
    spark, as_if_large, tmp_path
):
    goals = [goal(game_id=game_id) for game_id in range(5)]
    data_dir = write_tables(
        tmp_path / "in",
        shots=goals,
        shot_corrections=[make_correction("UPSERT", goals[0], time=9)],
    )
    archive.games_incremental_refresh(spark, data_dir, f"{tmp_path}/out")
    append_table_file(
        data_dir, "shot_corrections", [make_correction("UPSERT", goal(game_id=3))]
    )
    with mock.patch.object(
        corrected_games, "game_results", wraps=corrected_games.game_results
    ) as game_results_spy:
        changes_df = archive.games_incremental_refresh(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert [
        collect_sorted_rows(call.args[0], "game_id")
        for call in game_results_spy.call_args_list
    ] == [[(3,), (3,)]]
    assert collect_sorted_rows(
        changes_df, "game_id", "old_homeGoals", "new_homeGoals"
    ) == [(3, 1, 2)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("shot_corrections_merge", "archive"),
        ("stream_corrections_upsert", "corrections_upsert/archive"),
    ],
)
def test_stale_correction_does_not_overwrite_or_restore_rows_after_compaction(
    spark, tmp_path, job, table
):
    updated_goal, deleted_goal = goal(), goal()
    newer_corrections = [
        make_correction("UPSERT", updated_goal, issued=9, time=7, season=2011),
        make_correction("DELETE", deleted_goal, issued=9),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        shots=[updated_goal, deleted_goal],
        shot_corrections=newer_corrections,
    )
    JOBS[job](spark, data_dir, f"{tmp_path}/out")
    archive_table = open_table(spark, f"{tmp_path}/out/{table}")
    archive_table.compact()
    append_table_file(
        data_dir,
        "shot_corrections",
        [
            make_correction("UPSERT", row, issued=1)
            for row in (updated_goal, deleted_goal)
        ],
    )
    JOBS[job](spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(archive_table.read(), "shotID", "season", "time") == [
        (updated_goal["shotID"], 2011, 7)
    ]


@pytest.mark.parametrize(
    ("job", "base"),
    [
        ("shot_corrections_merge", "shots"),
        ("stream_corrections_upsert", "shots"),
        ("games_incremental_refresh", "shots"),
        ("live_season_archive", "shots"),
        ("sales_upsert", "game_sales"),
    ],
)
def test_base_file_added_between_runs_is_ingested(spark, tmp_path, job, base):
    tables = generate_dirty_tables(seed=2)
    rows = tables.pop(base)
    data_dir = write_tables(tmp_path / "in", **tables, **{base: rows[::2]})
    JOBS[job](spark, data_dir, f"{tmp_path}/out")
    append_table_file(data_dir, base, rows[1::2])
    assert_matches_sql(JOBS[job](spark, data_dir, f"{tmp_path}/out"), job, data_dir)


def test_season_reload_raises_when_other_seasons_are_stale(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", shots=[goal()])
    output_dir = f"{tmp_path}/out"
    archive.standings_season_reload(spark, data_dir, output_dir)
    append_table_file(data_dir, "shots", [goal(season=2015)])
    with pytest.raises(StaleTableError):
        archive.standings_season_reload(spark, data_dir, output_dir)
    rebuilt_df = archive.standings_season_reload(
        spark, data_dir, output_dir, rebuild=True
    )
    assert_matches_sql(rebuilt_df, "standings_season_reload", data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "shot_corrections_merge",
        "games_incremental_refresh",
        "live_season_archive",
        "sales_upsert",
    ],
)
def test_rerun_writes_no_new_files(spark, rough_dir, tmp_path, job):
    JOBS[job](spark, rough_dir, str(tmp_path))
    written_paths = set(tmp_path.rglob("*"))
    JOBS[job](spark, rough_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == written_paths


def test_season_archive_keeps_latest_versions_and_backfills_winners(spark, tmp_path):
    live_fields = {"season": 2023, "homeTeamWon": None}
    archived_goal = goal(shotID=1)
    revised_goal = goal(shotID=2, **live_fields)
    winning_goal = goal("AWAY", shotID=3, **live_fields)
    tied_game_shot = make_shot(shotID=4, game_id=2, **live_fields)
    feed = [
        make_feed_message(row, msg_id=row["shotID"])
        for row in (
            {**archived_goal, **live_fields, "game_id": 3},
            revised_goal,
            winning_goal,
            tied_game_shot,
        )
    ]
    feed.append(make_feed_message(revised_goal, delay=60, msg_id=0, event="MISS"))
    data_dir = write_tables(tmp_path / "in", shot_feed=feed)
    make_df(spark, "shots", [archived_goal, archived_goal]).write.parquet(
        f"{tmp_path}/elsewhere"
    )
    job_args = spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/elsewhere"
    with stop_at_commit(2), pytest.raises(SimulatedInterruption):
        archive.live_season_archive(*job_args)
    archive_df = archive.live_season_archive(*job_args)
    assert collect_sorted_rows(
        archive_df, "shotID", "season", "event", "homeTeamWon", "msg_id"
    ) == [
        (1, 2022, "GOAL", 1, None),
        (2, 2023, "MISS", 0, 0),
        (3, 2023, "GOAL", 0, 3),
        (4, 2023, "SHOT", None, 4),
    ]
    assert len(list(tmp_path.glob("out/**/season=2022"))) == 1


def test_result_history_tracks_goal_reassigned_to_another_game_and_back(
    spark, tmp_path
):
    reassigned_goal = goal(game_id=1)
    saved_shot = make_shot(game_id=2)
    corrections = [
        make_correction("UPSERT", reassigned_goal, issued=10, game_id=2),
        make_correction("UPSERT", saved_shot, issued=15, event="MISS"),
        make_correction("DELETE", reassigned_goal, issued=20),
        make_correction("UPSERT", reassigned_goal, issued=20, team="AWAY"),
        make_correction("REVIEW", reassigned_goal, issued=30),
    ]
    data_dir = write_tables(
        tmp_path, shots=[reassigned_goal, saved_shot], shot_corrections=corrections
    )
    history_df = archive.game_result_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df,
        "game_id",
        "version",
        "valid_from",
        "valid_to",
        "homeGoals",
        "awayGoals",
    ) == [
        (1, 1, None, at(10), 1, 0),
        (1, 2, at(20), None, 0, 1),
        (2, 1, None, at(10), 0, 0),
        (2, 2, at(10), at(20), 1, 0),
        (2, 3, at(20), None, 0, 0),
    ]


@pytest.mark.parametrize("job", ["shots_validation", "shots_load"])
def test_partitioned_write_does_not_buffer_rows_in_memory(
    spark, configure, rough_dir, tmp_path, job
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    original_conf = spark.conf.getAll
    with task_metrics(spark, tmp_path) as tasks:
        JOBS[job](spark, rough_dir, f"{tmp_path}/out")
    assert {
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    } == {0}
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job",
    [
        "shot_corrections_merge",
        "shots_repair",
        "live_season_archive",
        "stream_corrections_upsert",
    ],
)
def test_unchanged_shots_are_not_shuffled(spark, as_if_large, tmp_path, job):
    shots = [
        make_shot(shotID=shot_id, game_id=shot_id // 400) for shot_id in range(40_000)
    ]
    shots[5]["time"], shots[900]["homeTeamCode"] = None, "ZZZ"
    data_dir = write_tables(
        tmp_path / "in",
        shots=shots + shots[::300],
        shot_corrections=[
            make_correction("UPSERT", shots[7], time=9),
            make_correction("DELETE", shots[300]),
        ],
        shot_feed=[make_feed_message(goal(season=2023))],
    )
    with task_metrics(spark, tmp_path) as tasks:
        result_df = JOBS[job](spark, data_dir, f"{tmp_path}/out")
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < len(shots) / 10
    )
    assert_matches_sql(result_df, job, data_dir)


def test_season_archive_does_not_shuffle_unmatched_ids_within_feed_id_range(
    spark, as_if_large, tmp_path
):
    shots = [
        make_shot(shotID=shot_id, game_id=shot_id // 400)
        for shot_id in range(40_000)
        if shot_id != 777
    ]
    feed = [
        make_feed_message(goal(shotID=shot_id, season=2023))
        for shot_id in (0, 777, 778, 50_000)
    ]
    data_dir = write_tables(tmp_path / "in", shots=shots, shot_feed=feed)
    with task_metrics(spark, tmp_path) as tasks:
        archive_df = archive.live_season_archive(spark, data_dir, f"{tmp_path}/out")
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < len(shots) / 10
    )
    assert_matches_sql(archive_df, "live_season_archive", data_dir)


def test_season_archive_is_idempotent_for_null_negative_and_extreme_ids(
    spark, tmp_path
):
    existing_ids = [-(2**63), -64, 0, 63]
    new_ids = [None, -65, -1, 64, 2**63 - 1]
    feed = [
        make_feed_message(goal(shotID=shot_id, season=2023))
        for shot_id in existing_ids + new_ids
    ]
    data_dir = write_tables(
        tmp_path / "in",
        shots=[make_shot(shotID=shot_id) for shot_id in existing_ids],
        shot_feed=feed,
    )
    for _ in range(2):
        archive_df = archive.live_season_archive(spark, data_dir, f"{tmp_path}/out")
        assert collect_sorted_rows(archive_df, "season", "shotID") == [
            (2022, n) for n in existing_ids
        ] + [(2023, n) for n in new_ids]


def test_corrections_exceeding_prefilter_capacity_do_not_shuffle_archive(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 8)
    monkeypatch.setattr("rinkledger.storage.tables.SIEVE_KEYS", 64, raising=False)
    monkeypatch.setattr("rinkledger.storage.tables.MIN_ROWS_PER_FILE", 1000)
    monkeypatch.setattr("rinkledger.hockey.corrections.SHOTS_PER_RANGE", 5000)
    shots = [
        make_shot(shotID=shot_id, game_id=shot_id // 400) for shot_id in range(40_000)
    ]
    corrections = [make_correction("UPSERT", row, event="GOAL") for row in shots[::400]]
    corrections += [make_correction("DELETE", row) for row in shots[1::400]]
    data_dir = write_tables(tmp_path / "in", shots=shots, shot_corrections=corrections)
    with task_metrics(spark, tmp_path) as tasks:
        result_df = JOBS["stream_corrections_upsert"](
            spark, data_dir, f"{tmp_path}/out"
        )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < len(shots) / 4
    )
    assert_matches_sql(result_df, "stream_corrections_upsert", data_dir)


def test_correction_batch_is_materialized_once_and_merged_in_two_scans(spark, tmp_path):
    shots = [
        make_shot(shotID=shot_id, game_id=shot_id // 400) for shot_id in range(4000)
    ]
    corrections = [
        make_correction("UPSERT", shots[7], event="GOAL"),
        make_correction("DELETE", shots[300]),
    ]
    data_dir = write_tables(
        tmp_path / "in", shots=shots, shot_corrections=corrections * 2
    )
    with mock.patch(
        "rinkledger.storage.tables.materialize", wraps=materialize
    ) as materialize_spy:
        with task_metrics(spark, tmp_path) as tasks:
            result_df = JOBS["stream_corrections_upsert"](
                spark, data_dir, f"{tmp_path}/out"
            )
    # Loading the archive accounts for the other four scans.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 6.5 * len(
        shots
    )
    assert not any(
        "_deleted" in call.args[0].columns for call in materialize_spy.call_args_list
    )
    assert_matches_sql(result_df, "stream_corrections_upsert", data_dir)


def test_streaming_upsert_handles_null_ids_and_duplicate_or_absent_corrections(
    spark, tmp_path
):
    null_id_shot = make_shot(shotID=None)
    unchanged_shot = make_shot(event=None, time=None)
    data_dir = write_tables(
        tmp_path / "in", shots=[null_id_shot, unchanged_shot, unchanged_shot]
    )
    append_table_file(
        data_dir,
        "shot_corrections",
        [make_correction("UPSERT", null_id_shot, event="GOAL", time=7)] * 2,
    )
    result_df = JOBS["stream_corrections_upsert"](
        spark, data_dir, f"{tmp_path}/out", files_per_batch=1
    )
    assert collect_sorted_rows(result_df) == [(2022, 1, 2, 1, 1, 7)]


@pytest.mark.parametrize("size", [8_000, 32_000])
def test_shuffle_read_per_task_stays_bounded_as_load_grows(
    spark, as_if_large, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(quality, "SHOTS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr("rinkledger.storage.workspace.SPLIT_BYTES", 16_000)
    shots = [make_shot(shotID=64 * i, game_id=i // 80) for i in range(size)]
    data_dir = write_tables(tmp_path / "in", shots=shots)
    with task_metrics(spark, tmp_path) as tasks:
        assert_matches_sql(
            archive.shots_load(spark, data_dir, f"{tmp_path}/out"),
            "shots_load",
            data_dir,
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2000
    )
