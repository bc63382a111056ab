import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from rinkledger.plans.games import game_results
from rinkledger.plans.streams import stream_game_results
from rinkledger.sources.parquet import read_table, table_fingerprint
from rinkledger.sources.schemas import SchemaError
from tests.support import (
    make_arrow_table,
    append_table_file,
    make_df,
    goal,
    collect_sorted_rows,
    write_tables,
)


def test_read_upcasts_ids_and_allows_extra_or_missing_unused_columns(spark, tmp_path):
    shots = make_df(spark, "shots", [goal()]).drop("shotType", "shotID")
    shots.withColumns(
        {"game_id": col("game_id").cast("int"), "rink": lit("x")}
    ).write.parquet(f"{tmp_path}/shots.parquet")
    games = game_results(spark, str(tmp_path))
    assert dict(games.dtypes)["game_id"] == "bigint"
    assert collect_sorted_rows(games, "homeGoals") == [(1,)]


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    shots = (
        make_df(spark, "shots", [goal()]).drop("event").withColumn("time", lit("12:00"))
    )
    shots.write.parquet(f"{tmp_path}/shots.parquet")
    with pytest.raises(
        SchemaError, match="time is string, expected int; event is missing"
    ):
        read_table(spark, str(tmp_path), "shots")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    data_dir = write_tables(tmp_path, shots=[goal()])
    before = table_fingerprint(spark, data_dir, "shots")
    assert table_fingerprint(spark, data_dir, "shots") == before
    append_table_file(data_dir, "shots", [goal()])
    assert table_fingerprint(spark, data_dir, "shots") != before


@pytest.mark.parametrize("job", [game_results, stream_game_results])
@pytest.mark.parametrize("layout", ["file", "partitions", "subfolders"])
def test_reads_shots_from_arbitrary_path_in_each_layout(spark, tmp_path, job, layout):
    rows = [goal(season=2021), goal(season=2022)]
    path = f"{tmp_path}/nhl export"
    if layout == "file":
        pq.write_table(make_arrow_table("shots", rows), path)
    elif layout == "partitions":
        make_df(spark, "shots", rows).write.parquet(path, partitionBy="season")
    else:
        for row in rows:
            make_df(spark, "shots", [row]).write.parquet(f"{path}/{row['season']}")
    assert collect_sorted_rows(job(spark, path), "season", "homeGoals") == [
        (2021, 1),
        (2022, 1),
    ]
