"""Team rating and season simulation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkledger.hockey import elo, ratings, simulation
from rinkledger.plans.inputs import read_games, read_shots


def team_elo_ratings(
    spark: SparkSession, data_dir: str, games_per_stretch: int = elo.GAMES_PER_STRETCH
) -> DataFrame:
    """Compute each team's Elo rating at the end of every regular season."""
    return elo.compute_elo_ratings(read_games(spark, data_dir), games_per_stretch)


def team_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by goal margin, adjusted for opponent strength."""
    return ratings.compute_margin_ratings(read_games(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams with PageRank, giving more weight to wins over strong opponents."""
    return ratings.compute_pagerank_scores(read_games(spark, data_dir))


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components; team records are only comparable within a component."""
    return ratings.schedule_components(read_shots(spark, data_dir))


def season_simulation(
    spark: SparkSession, data_dir: str, replays: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each team's expected points and last-place probability per regular season by Monte Carlo simulation."""
    return simulation.simulate_seasons(read_games(spark, data_dir), replays, seed)
