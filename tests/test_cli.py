import logging

import pytest
from pyspark.errors import AnalysisException

from rinkledger.cli import build_parser, main
from rinkledger.plans.catalog import JOBS
from tests.support import assert_matches_sql


def test_job_parameters_become_typed_options():
    options = build_parser().parse_args(
        ["stream_feed_ingest", "in", "--output-dir", "out", "--files-per-batch", "2"]
    )
    assert (options.output_dir, options.files_per_batch, options.poll_seconds) == (
        "out",
        2,
        None,
    )


def test_save_writes_result_and_fails_if_path_exists(spark, rough_dir, tmp_path):
    command = ["team_wins", rough_dir, "--save", f"{tmp_path}/wins"]
    main(command)
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/wins"), "team_wins", rough_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_season_report_prints_best_and_worst_teams(spark, rough_dir, capsys):
    JOBS["season_report"](spark, rough_dir, season=2021)
    stdout = capsys.readouterr().out
    assert (
        "best_playoff" in stdout and "worst_regular" in stdout and "2022" not in stdout
    )


@pytest.mark.parametrize(
    "job", ["game_results", "playoff_records", "regular_season_standings"]
)
def test_results_are_sorted_and_row_count_is_logged(spark, rough_dir, caplog, job):
    with caplog.at_level(logging.INFO, "rinkledger"):
        sort_keys = [row[:2] for row in JOBS[job](spark, rough_dir).collect()]
    assert sort_keys == sorted(sort_keys)
    assert caplog.messages[-1].startswith(f"{len(sort_keys)} ")


@pytest.mark.parametrize(
    ("job", "keys"),
    [("games_preview", 2), ("legacy_playoff_records", 1), ("legacy_standings", 1)],
)
def test_preview_and_legacy_results_are_sorted(
    spark, rough_dir, as_if_large, job, keys
):
    sort_keys = [row[:keys] for row in JOBS[job](spark, rough_dir).collect()]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)
