"""Elo ratings for each regular season.

Every game depends on earlier ones, and a season may not fit in one task. Each season is therefore split into batches of
consecutive games (the `stretch` column). Batches run sequentially, with all seasons in parallel. A batch writes each
team's final rating to the partition of the next batch in which that team plays, so every game is processed exactly once
and every rating is read once.

Within a batch, teams in different connected components cannot affect each other, so components run independently.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from rinkledger.functions.shots import TEAM_SEASON_KEY, is_regular
from rinkledger.hockey.games import drop_same_team_games
from rinkledger.operators.graphs.components import connected_components
from rinkledger.operators.joins import null_safe_join
from rinkledger.operators.sequences import with_prefix_sums
from rinkledger.operators.tasks import runs_in_tasks
from rinkledger.storage.workspace import (
    materialize_as_parquet,
    materialize_measured,
    scratch_folder,
)

START_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0
GAMES_PER_STRETCH = 250_000

_ORDER_OF_PLAY = ["game_id", "homeTeamCode", "awayTeamCode"]
_GAMES = "season int, component string, number bigint, homeTeamCode string, awayTeamCode string, result double"
# Team state per batch: one row points to the team's next batch; another holds its prior game count and rating, if any.
_NOTES = (
    "season int, component string, teamCode string, next_stretch bigint, next_component string, "
    "games bigint, rating double"
)
_RATINGS = ["season", "teamCode", "games", "rating"]


def compute_elo_ratings(
    games: DataFrame, batch_size: int = GAMES_PER_STRETCH
) -> DataFrame:
    """Compute each team's game count and final rating per regular season. Ratings reset every season."""
    spark = games.sparkSession
    scratch_dir = scratch_folder(games.sparkSession)

    def append_partitioned(df: DataFrame, name: str) -> None:
        df.write.parquet(f"{scratch_dir}/{name}", mode="append", partitionBy="stretch")

    def read_partition(name: str, schema: str, batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(
            f"{scratch_dir}/{name}/stretch={batch_id}"
        )

    results = drop_same_team_games(games.where(is_regular())).select(
        "season",
        *_ORDER_OF_PLAY,
        expr("(signum(homeGoals - awayGoals) + 1) / 2").alias("result"),
    )
    numbered = with_prefix_sums(results, ["season"], _ORDER_OF_PLAY, number=lit(1))
    schedule, metrics = materialize_measured(
        numbered.withColumn("stretch", expr(f"number DIV {batch_size}")),
        stretches=F.max("stretch") + 1,
    )
    if metrics["stretches"] is None:
        return spark.createDataFrame([], _NOTES).select(*_RATINGS)
    edges = schedule.selectExpr(
        "season", "stretch", "homeTeamCode AS source", "awayTeamCode AS target"
    )
    teams = materialize_as_parquet(connected_components(edges, ["season", "stretch"]))
    home_teams = teams.withColumnRenamed("node", "homeTeamCode")
    append_partitioned(
        null_safe_join(schedule, home_teams, ["season", "stretch", "homeTeamCode"]),
        "games",
    )
    append_partitioned(
        _build_next_game_lookup(
            teams.withColumnRenamed("node", "teamCode"), metrics["stretches"]
        ),
        "notes",
    )
    for batch_id in range(metrics["stretches"]):
        grouped_state = read_partition("notes", _NOTES, batch_id).groupBy(
            "season", "component"
        )
        cogrouped = (
            read_partition("games", _GAMES, batch_id)
            .groupBy("season", "component")
            .cogroup(grouped_state)
        )
        updated_state = cogrouped.applyInPandas(_play, _NOTES).drop("component")
        append_partitioned(
            updated_state.withColumnsRenamed(
                {"next_stretch": "stretch", "next_component": "component"}
            ),
            "notes",
        )
    return read_partition("notes", _NOTES, metrics["stretches"]).select(*_RATINGS)


def _build_next_game_lookup(teams: DataFrame, num_batches: int) -> DataFrame:
    """Add each team's next batch and component. A team has one row per batch, so window partitions stay small."""
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("stretch")
    next_batch = lead("stretch", default=num_batches)
    next_component = lead("component")
    return teams.withColumns(
        {
            "next_stretch": next_batch.over(team_window),
            "next_component": next_component.over(team_window),
        }
    )


@runs_in_tasks
def _play(games: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
    teams = notes.dropna(subset="next_stretch")
    prior_state = notes.dropna(subset="rating").set_index("teamCode")
    ratings = (
        dict.fromkeys(teams["teamCode"], START_RATING) | prior_state["rating"].to_dict()
    )
    game_counts = dict.fromkeys(teams["teamCode"], 0) | prior_state["games"].to_dict()
    games = games.sort_values("number")
    for home, away, result in zip(
        games["homeTeamCode"], games["awayTeamCode"], games["result"]
    ):
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / RATING_SCALE))
        delta = K_FACTOR * (result - expected)
        ratings[home] += delta
        ratings[away] -= delta
        game_counts[home] += 1
        game_counts[away] += 1
    return teams.assign(
        games=teams["teamCode"].map(game_counts), rating=teams["teamCode"].map(ratings)
    )
