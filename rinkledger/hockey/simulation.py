"""Monte Carlo simulation of regular-season outcomes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from rinkledger.functions.shots import GAME_KEY, TEAM_SEASON_KEY, is_regular
from rinkledger.hockey.games import drop_same_team_games, team_games
from rinkledger.operators.joins import null_safe_join
from rinkledger.operators.ranking import first_per_group
from rinkledger.operators.tasks import runs_in_tasks
from rinkledger.storage.workspace import materialize, materialize_as_parquet

# Points for a loss, a tie and a win.
_POINTS = np.array([0, 1, 3], np.int32)
# A task flushes its running totals once it has buffered this many values.
_TOTALS_PER_TASK = 4_000_000


def simulate_seasons(games: DataFrame, replays: int = 1000, seed: int = 0) -> DataFrame:
    """Simulate each regular season `replays` times and return each team's `games`, `expected_points` and `last_chance`.

    A team's goals are drawn from a Poisson distribution whose mean is the average of its goals scored and its opponent's
    goals conceded per game. Teams that tie for the fewest points share last place equally. Each game has its own random
    generator, seeded from `seed` and the game key, so the result does not depend on row order.
    """
    if replays < 1:
        raise ValueError("A season needs at least one replay")
    team_results = team_games(
        materialize(drop_same_team_games(games.where(is_regular())))
    )
    team_stats = team_results.groupBy(*TEAM_SEASON_KEY).agg(
        count("*").alias("games"),
        avg("goalsFor").alias("scores"),
        avg("goalsAgainst").alias("concedes"),
    )
    goal_means = (
        null_safe_join(team_results, team_stats, TEAM_SEASON_KEY)
        .groupBy(*GAME_KEY)
        .agg(
            expr("avg(if(side = 'HOME', scores, concedes)) AS home_mean"),
            expr("avg(if(side = 'HOME', concedes, scores)) AS away_mean"),
        )
    )
    # A league's games have nearby ids, so sorting co-locates them and one task can pre-aggregate most of a team's season.
    seeded_games = (
        materialize(goal_means)
        .orderBy("season", "game_id")
        .withColumn("seed", xxhash64(lit(seed), *GAME_KEY))
    )
    partial_totals = seeded_games.mapInPandas(
        lambda batches: _play(batches, replays),
        "season int, teamCode string, points array<int>",
    )
    by_replay = partial_totals.select(
        *TEAM_SEASON_KEY, posexplode("points").alias("replay", "points")
    )
    totals = materialize_as_parquet(
        by_replay.groupBy(*TEAM_SEASON_KEY, "replay").agg(
            F.sum("points").alias("points")
        )
    )

    tie_key = ["season", "replay", "points"]
    last_place = first_per_group(
        totals.groupBy(tie_key).agg(count("*").alias("sharing")),
        tie_key[:2],
        [asc("points")],
    )
    # Use decimals so the sum does not depend on the order of addition.
    last_place_share = coalesce(1 / col("sharing"), lit(0)).cast("decimal(19,18)")
    outcomes = (
        null_safe_join(totals, last_place, tie_key, "left")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            (F.sum("points") / replays).alias("expected_points"),
            (F.sum(last_place_share).cast("double") / replays).alias("last_chance"),
        )
    )
    return team_stats.select(*TEAM_SEASON_KEY, "games").join(
        outcomes, list(TEAM_SEASON_KEY)
    )


@runs_in_tasks
def _play(batches: Iterator[pd.DataFrame], replays: int) -> Iterator[pd.DataFrame]:
    """Simulate the games in `batches` and yield partial point totals per team and season, one value per replay."""
    totals = {}

    def flush_totals() -> pd.DataFrame:
        rows = [(*team_season, points) for team_season, points in totals.items()]
        totals.clear()
        return pd.DataFrame(rows, columns=[*TEAM_SEASON_KEY, "points"])

    for batch in batches:
        for game in batch.itertuples():
            rng = np.random.default_rng(game.seed % 2**64)
            home_outcome = np.sign(
                rng.poisson(game.home_mean, replays)
                - rng.poisson(game.away_mean, replays)
            )
            for team, team_outcome in (
                (game.homeTeamCode, home_outcome),
                (game.awayTeamCode, -home_outcome),
            ):
                totals[game.season, team] = (
                    totals.get((game.season, team), 0) + _POINTS[team_outcome + 1]
                )
            if len(totals) * replays >= _TOTALS_PER_TASK:
                yield flush_totals()
    if totals:
        yield flush_totals()
