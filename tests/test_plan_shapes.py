"""Check that executed plans scan their input once, prune it, and avoid unnecessary shuffles."""

import re

import pytest

from rinkledger.plans.catalog import JOBS
from rinkledger.sources.parquet import read_table
from rinkledger.storage.tables import Table
from tests.support import executed_plan

EXPECTED_SHUFFLE_COUNTS = {
    "game_lookup": 1,
    "games_preview": 1,
    "team_games": 1,
    "game_points": 1,
    "period_line_scores": 1,
    "impossible_result_audit": 1,
    "top_publisher": 1,
    "team_season_totals": 2,
    "team_losses": 2,
    "home_away_splits": 2,
    "head_to_head": 2,
    "team_shot_shares": 2,
    "shot_conversion_cube": 2,
    "missing_goal_audit": 2,
    "rebound_conversion": 2,
    "publisher_yearly_growth": 2,
    "legacy_top_publisher_yearly_sales": 2,
    "best_playoff_teams": 3,
    "worst_regular_teams": 3,
}


@pytest.mark.parametrize(("job", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_has_one_scan_no_joins_and_expected_shuffles(
    spark, sample_dir, job, shuffles
):
    plan = executed_plan(JOBS[job](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        1,
        0,
        shuffles,
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    ["strength_of_schedule", "game_identity_conflicts", "publisher_yearly_leaders"],
)
def test_plan_branches_share_one_scan_via_exchange_reuse(spark, sample_dir, job):
    plan = executed_plan(JOBS[job](spark, sample_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("game_lookup", "EqualTo(game_id,20425)"),
        ("non_regulation_games", "EqualTo(season,2021)"),
        ("best_playoff_teams", "EqualTo(isPlayOffGame,1)"),
        ("worst_regular_team_in_season", "EqualTo(season,2022)"),
        ("top_publisher", "GreaterThanOrEqual(Year,2000)"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, configure, job, pushed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(JOBS[job](spark, sample_dir))
    assert pushed in plan
    assert "shotType" not in plan and "Genre" not in plan


@pytest.mark.parametrize(
    "job", ["best_playoff_teams", "worst_regular_teams", "publisher_yearly_leaders"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(JOBS[job](spark, sample_dir))
    )


def test_season_filter_prunes_table_partitions(spark, rough_dir, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="season")
    table.write(read_table(spark, rough_dir, "shots"))
    assert re.search(
        r"PartitionFilters: \[[^]]*season#\d+ = 2021",
        executed_plan(table.read().filter("season = 2021")),
    )
