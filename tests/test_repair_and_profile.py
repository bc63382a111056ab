import pytest

from rinkledger.operators import joins, profiles
from rinkledger.plans.games import game_results
from rinkledger.plans.quality import shots_profile, shots_repair
from rinkledger.sources.schemas import SchemaError
from rinkledger.storage import workspace
from rinkledger.storage.tables import open_table
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    make_shot,
    task_metrics,
    write_tables,
)


def test_repair_uses_shots_from_same_game_and_logs_every_change(spark, tmp_path):
    inconsistent_shot = make_shot(
        shotID=3,
        homeTeamCode="ZZZ",
        isPlayOffGame=1,
        time=1201,
        period=2,
        location="NEU. ZONE",
    )
    shots = [
        make_shot(shotID=1, time=None, period=0, event=" goal", homeTeamWon=2),
        make_shot(shotID=2, time=0, period=None, team="both", isPlayOffGame=None),
        *[inconsistent_shot] * 5,
        make_shot(shotID=10**12, time=-5, period=None, isPlayOffGame=2),
    ]
    repaired = shots_repair(
        spark, write_tables(tmp_path / "in", shots=shots), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(repaired, "shotID", "time", "period") == [
        (1, None, None),
        (2, 0, 1),
        (3, 1201, 2),
        (10**12, 1201, 2),
    ]
    assert collect_sorted_rows(
        open_table(spark, f"{tmp_path}/out/repair_log").read()
    ) == [
        (1, "event", " goal", "GOAL"),
        (1, "homeTeamWon", "2", "1"),
        (1, "period", "0", None),
        (2, "isPlayOffGame", None, "0"),
        (2, "period", None, "1"),
        (2, "team", "both", None),
        (3, "homeTeamCode", "ZZZ", "AAA"),
        (3, "isPlayOffGame", "1", "0"),
        (3, "location", "NEU. ZONE", "Neu. Zone"),
        (10**12, "isPlayOffGame", "2", "0"),
        (10**12, "period", None, "2"),
        (10**12, "time", "-5", "1201"),
    ]
    assert collect_sorted_rows(
        game_results(spark, f"{tmp_path}/out/repaired_shots")
    ) == [(2022, 1, "AAA", "BBB", 0, 1, 0, 0)]


def test_repair_is_idempotent(spark, rough_dir, tmp_path):
    first_run = shots_repair(spark, rough_dir, str(tmp_path))
    second_run = shots_repair(spark, f"{tmp_path}/repaired_shots")
    assert collect_sorted_rows(second_run.drop("repaired")) == collect_sorted_rows(
        first_run.drop("repaired")
    )
    assert (
        second_run.filter("repaired").count()
        == 0
        < first_run.filter("repaired").count()
    )


def test_repair_limits_read_and_write_amplification(spark, as_if_large, tmp_path):
    shots = [make_shot(shotID=i, game_id=i // 100) for i in range(10_000)]
    shots[5]["time"], shots[900]["homeTeamCode"], shots[2000]["event"] = (
        None,
        "ZZZ",
        "goal",
    )
    data_dir = write_tables(tmp_path / "in", shots=shots + shots[::300])
    with task_metrics(spark, tmp_path) as tasks:
        repaired = shots_repair(spark, data_dir, f"{tmp_path}/out")
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 6.5 * len(
        shots
    )
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 1.5 * len(
        shots
    )
    assert_matches_sql(repaired, "shots_repair", data_dir)
    assert collect_sorted_rows(
        open_table(spark, f"{tmp_path}/out/repair_log").read(), "shotID"
    ) == [(5,), (900,), (2000,)]


def test_repair_is_correct_with_saturated_bloom_filters(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    # Use sparse IDs so that sequences of null times start, end and span entire ID buckets within a game.
    shots = [
        make_shot(
            shotID=n * 20_000,
            game_id=n // 12,
            time=n if n % 11 > 6 else None,
            isPlayOffGame=int(n % 5 == 0),
        )
        for n in range(2400)
    ]
    data_dir = write_tables(tmp_path, shots=shots + shots[::7])
    assert_matches_sql(shots_repair(spark, data_dir), "shots_repair", data_dir)


def test_repair_drops_null_keys_and_keeps_distinct_rows_with_same_id(spark, tmp_path):
    shots = [
        make_shot(shotID=None, homeTeamWon=0),
        make_shot(shotID=1, season=None),
        make_shot(shotID=2, game_id=None, time=None),
        make_shot(shotID=3, time=30),
        make_shot(shotID=4, time=None, homeTeamWon=0),
        make_shot(shotID=5, game_id=2, event=None),
        make_shot(shotID=5, game_id=2, period=None),
        make_shot(shotID=6, game_id=3, homeTeamCode=None, homeTeamWon=None),
    ]
    repaired = shots_repair(spark, write_tables(tmp_path, shots=shots))
    assert collect_sorted_rows(
        repaired, "shotID", "event", "homeTeamCode", "time", "homeTeamWon", "repaired"
    ) == [
        (3, "SHOT", "AAA", 30, 0, True),
        (4, "SHOT", "AAA", 30, 0, True),
        (5, None, "AAA", 100, 1, False),
        (5, "SHOT", "AAA", 100, 1, True),
        (6, "SHOT", None, 100, None, False),
    ]


def test_profile_uses_numeric_ordering_and_counts_duplicates(spark, tmp_path):
    values = [(9, ""), (10, "b"), (10, None), (-100, "a"), (-100, None)]
    shots = [
        make_shot(time=time, shotType=shot_type, location=None)
        for time, shot_type in values
    ]
    profile = {
        row[1]: row[2:]
        for row in collect_sorted_rows(
            shots_profile(spark, write_tables(tmp_path, shots=shots))
        )
    }
    assert len(profile) == 14
    assert profile["time"] == (5, 0, 3, "-100", "10", "-100", 2)
    assert profile["shotType"] == (5, 2, 3, "", "b", "", 1)
    assert profile["location"] == (5, 5, 0, None, None, None, 0)


def test_profile_schema_error_lists_missing_columns(spark, tmp_path):
    make_df(spark, "shots", [make_shot()]).drop("period", "shotType").write.parquet(
        f"{tmp_path}/log"
    )
    with pytest.raises(SchemaError, match="period is missing.*shotType is missing"):
        shots_profile(spark, f"{tmp_path}/log")


def test_profile_limits_records_per_task_for_high_cardinality_column(
    spark, tmp_path, as_if_large, configure, monkeypatch
):
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    monkeypatch.setattr(workspace, "SPLIT_BYTES", 1 << 16)
    monkeypatch.setattr(profiles, "VALUES_PER_TASK", 1000)
    spark.range(0, 8000, numPartitions=8).selectExpr(
        "2022 AS season", "id"
    ).write.parquet(f"{tmp_path}/ids")
    with task_metrics(spark, tmp_path) as tasks:
        profile = collect_sorted_rows(
            profiles.profile_columns(spark.read.parquet(f"{tmp_path}/ids"), "season")
        )
    assert profile == [(2022, "id", 8000, 0, 8000, "0", "7999", "0", 1)]
    assert max(task["Input Metrics"]["Records Read"] for task in tasks) <= 1000
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= 1000
    )
