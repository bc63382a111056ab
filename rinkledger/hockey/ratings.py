"""Team ratings derived from the matchup graph. Each season is a separate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rinkledger.functions.shots import TEAM_SEASON_KEY
from rinkledger.hockey.matchups import compute_season_matchups
from rinkledger.operators.graphs.components import connected_components
from rinkledger.operators.graphs.least_squares import fit_differences
from rinkledger.operators.graphs.pagerank import pagerank
from rinkledger.operators.joins import null_safe_join
from rinkledger.storage.workspace import materialize

AVERAGE_RATING = 100.0
_TEAM_TO_EDGE_COLUMNS = {"teamCode": "source", "opponent": "target"}
_NODE_TO_TEAM_COLUMNS = {"node": "teamCode"}


def compute_margin_ratings(games: DataFrame) -> DataFrame:
    """Fit opponent-adjusted ratings whose differences best predict regular-season goal margins.

    Each rating is regularized toward 100 with the weight of one extra game. This stabilizes ratings for teams
    with few games and makes the solution unique, even when the matchup graph is disconnected.
    """
    matchups = materialize(compute_season_matchups(games))
    edges = matchups.withColumnsRenamed(
        {**_TEAM_TO_EDGE_COLUMNS, "games": "weight", "margin": "difference"}
    )
    offsets = fit_differences(edges, by=["season"]).withColumnsRenamed(
        _NODE_TO_TEAM_COLUMNS
    )
    records = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("games"),
        (F.sum("margin") / F.sum("games")).alias("mean_margin"),
    )
    rating = (col("value") + AVERAGE_RATING).alias("rating")
    return records.join(offsets, list(TEAM_SEASON_KEY)).select(*records.columns, rating)


def compute_pagerank_scores(games: DataFrame) -> DataFrame:
    """Compute PageRank scores, treating each regular-season loss as an edge from the loser to the winner."""
    matchups = materialize(compute_season_matchups(games))
    edges = matchups.withColumnsRenamed({**_TEAM_TO_EDGE_COLUMNS, "defeats": "weight"})
    scores = pagerank(edges, by=["season"]).withColumnsRenamed(_NODE_TO_TEAM_COLUMNS)
    return (
        matchups.groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("defeats").alias("defeats"))
        .join(scores, list(TEAM_SEASON_KEY))
    )


def schedule_components(shots: DataFrame) -> DataFrame:
    """Return each team's connected component in the matchup graph, the component size and the team's opponent count."""
    matchups = shots.select("season", "homeTeamCode", "awayTeamCode").distinct()
    both_directions_expr = "stack(2, homeTeamCode, awayTeamCode, awayTeamCode, homeTeamCode) AS (teamCode, opponent)"
    edges = materialize(matchups.selectExpr("season", both_directions_expr).distinct())
    components = connected_components(
        edges.filter("teamCode <= opponent").withColumnsRenamed(_TEAM_TO_EDGE_COLUMNS),
        by=["season"],
    )
    opponent_counts = edges.groupBy(*TEAM_SEASON_KEY).agg(
        expr("count_if(opponent <> teamCode) AS opponents")
    )
    teams = materialize(
        components.withColumnsRenamed(_NODE_TO_TEAM_COLUMNS).join(
            opponent_counts, list(TEAM_SEASON_KEY)
        )
    )
    component_sizes = teams.groupBy("season", "component").agg(
        count("*").alias("component_teams")
    )
    return null_safe_join(teams, component_sizes, ["season", "component"]).select(
        *TEAM_SEASON_KEY, "component", "component_teams", "opponents"
    )
