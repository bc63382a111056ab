"""Build and store league tables from the shot log in resumable steps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from rinkledger.hockey.games import game_results
from rinkledger.hockey.playoffs import get_best_teams, playoff_records
from rinkledger.hockey.standings import standings, get_worst_teams
from rinkledger.storage.tables import Table, id_range_partition_expr

log = logging.getLogger(__name__)

# Games played around the same time have nearby ids, so an update touches few id-range partitions.
GAMES_PER_RANGE = 256
GAME_RANGES = id_range_partition_expr("game_id", GAMES_PER_RANGE)


def build_league_tables(
    shots: DataFrame, folder: str, input_version: str
) -> dict[str, DataFrame]:
    """Write the games, playoff records, standings and best and worst team tables, and return them by name.

    Each table is computed from its stored upstream table, so the shots are read once. Tables already
    built from `input_version` are skipped, which lets an interrupted run resume where it left off.
    """
    tables = {}

    def write_if_stale(
        name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        table = Table(shots.sparkSession, f"{folder}/{name}", partition_by)
        if table.version().built_from == input_version:
            log.info("%s is up to date", name)
        else:
            table.write(df, built_from=input_version)
        tables[name] = table.read()
        return tables[name]

    # Without rebalancing, every task would write a small file into every season partition.
    games = write_if_stale(
        "games", game_results(shots).hint("rebalance", "season"), partition_by="season"
    )
    records = write_if_stale("playoff_records", playoff_records(games))
    season_standings = write_if_stale("standings", standings(games))
    write_if_stale("best_playoff_teams", get_best_teams(records))
    write_if_stale("worst_regular_teams", get_worst_teams(season_standings))
    return tables
