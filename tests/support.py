"""Test helpers for building small tables and comparing results."""

import itertools
import json
import math
import tempfile
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rinkledger.plans.catalog import get_reference_sql
from rinkledger.session import build_session
from rinkledger.sources.schemas import TABLE_SCHEMAS
from rinkledger.storage.files import Location

# Disable automatic broadcast joins and shuffle partition coalescing so small inputs are planned like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
BASE_TIMESTAMP = datetime(2023, 10, 2, 18, 0, tzinfo=timezone.utc)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_id_counter = itertools.count(1_000_000)


def local_session():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rinkledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def at(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_shot(**overrides):
    """Build a valid saved-shot record with a unique ID, applying any field `overrides`."""
    return {
        "shotID": next(_id_counter),
        "homeTeamCode": "AAA",
        "awayTeamCode": "BBB",
        "season": 2022,
        "isPlayOffGame": 0,
        "game_id": 1,
        "time": 100,
        "period": 1,
        "team": "HOME",
        "location": "AWAYZONE",
        "event": "SHOT",
        "homeTeamGoals": 0,
        "awayTeamGoals": 0,
        "homeTeamWon": 1,
        "shotType": "Wrist",
        **overrides,
    }


def goal(team="HOME", **overrides):
    return make_shot(event="GOAL", team=team, **overrides)


def make_game_shots(
    game_id, home_team, away_team, home_goal_times=(), away_goal_times=(), **overrides
):
    """Build a game's shot records: one saved shot plus goals at the given times."""
    game_fields = {
        "game_id": game_id,
        "homeTeamCode": home_team,
        "awayTeamCode": away_team,
        **overrides,
    }
    goals = [goal("HOME", time=time, **game_fields) for time in home_goal_times]
    goals += [goal("AWAY", time=time, **game_fields) for time in away_goal_times]
    return [make_shot(**game_fields), *goals]


def make_correction(op, row, issued=0, **overrides):
    return {
        **row,
        "correction_id": next(_id_counter),
        "issued_at": at(issued),
        "op": op,
        **overrides,
    }


def make_feed_message(row, offset=0, delay=1, **overrides):
    """Build a feed message for a shot taken `offset` seconds after `BASE_TIMESTAMP`."""
    return {
        **row,
        "msg_id": next(_id_counter),
        "shot_at": at(offset),
        "received_at": at(offset + delay),
        **overrides,
    }


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_table_file(folder, table_name, rows):
    """Append rows to a table in `folder` as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, which Spark ignores, so a running stream never reads a partial file.
    staging_path = table_dir / ".incoming"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{next(_id_counter)}.parquet")


def write_tables(folder, **tables):
    """Write every table in `TABLE_SCHEMAS` to `folder`. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, job, data_dir):
    assert_same_table(df.toArrow(), run_sql(get_reference_sql(job), data_dir))


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stop_at_commit(number):
    """Fail the job just before it commits its `number`-th table version, after the data has been written."""
    original_publish = Location.publish_text
    call_counter = itertools.count(1)

    def publish_or_fail(*args):
        if next(call_counter) == number:
            raise SimulatedInterruption
        original_publish(*args)

    with mock.patch.object(Location, "publish_text", publish_or_fail):
        yield


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the block's task metrics from Spark's event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _sorted_rows(table):
    def sort_key(row):
        return [
            (0, 0) if value is None else (1, 0) if value != value else (2, value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
