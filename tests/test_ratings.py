"""Compare team ratings with reference implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from rinkledger.hockey import elo, ratings
from rinkledger.hockey.elo import compute_elo_ratings
from rinkledger.hockey.games import game_results
from rinkledger.operators.graphs import flows, least_squares
from rinkledger.operators.graphs.components import connected_components
from rinkledger.plans.inputs import read_games
from rinkledger.plans.ratings import schedule_components
from tests.support import (
    assert_matches_sql,
    executed_plan,
    make_df,
    make_game_shots,
    collect_sorted_rows,
)


def group_games_by_season(games):
    """Group regular-season games between distinct teams by season, as (home, away, home margin) in game order."""
    seasons = defaultdict(list)
    for (
        season,
        _,
        home,
        away,
        is_playoff,
        home_goals,
        away_goals,
        _,
    ) in collect_sorted_rows(games):
        if is_playoff == 0 and home != away:
            seasons[season].append((home, away, home_goals - away_goals))
    return seasons


def get_team_codes(played):
    return sorted({team for home, away, _ in played for team in (home, away)})


def replay_elo(played):
    rating = dict.fromkeys(get_team_codes(played), 1500.0)
    for home, away, margin in played:
        delta = 20 * (
            (np.sign(margin) + 1) / 2
            - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400))
        )
        rating[home], rating[away] = rating[home] + delta, rating[away] - delta
    return rating


def solve_margins(played):
    teams = get_team_codes(played)
    design_matrix = [
        [(team == home) - (team == away) for team in teams] for home, away, _ in played
    ]
    targets = [margin for *_, margin in played] + [100] * len(teams)
    return dict(
        zip(
            teams,
            np.linalg.lstsq(np.vstack([design_matrix, np.eye(len(teams))]), targets)[0],
        )
    )


def solve_win_graph(played):
    teams = get_team_codes(played)
    n = len(teams)
    weights = np.zeros((len(teams), len(teams)))
    for home, away, margin in played:
        winner, loser = (home, away) if margin > 0 else (away, home)
        weights[teams.index(winner), teams.index(loser)] += margin != 0
    weights[:, weights.sum(axis=0) == 0] = 1
    return dict(
        zip(
            teams,
            np.linalg.solve(
                np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
            ),
        )
    )


def compute_expected_ratings(solver, games):
    return {
        (season, team): v
        for season, played in group_games_by_season(games).items()
        for team, v in solver(played).items()
    }


def collect_by_season_and_team(df, column):
    return {
        (season, team): value
        for season, team, value in collect_sorted_rows(df, "season", "teamCode", column)
    }


def count_games(played):
    return Counter(team for home, away, _ in played for team in (home, away))


@pytest.mark.parametrize(
    ("tables", "stretch"), [("sample_dir", 10**6), ("sample_dir", 40), ("rough_dir", 7)]
)
def test_elo_matches_sequential_replay(spark, request, as_if_large, tables, stretch):
    games = read_games(spark, request.getfixturevalue(tables))
    result = compute_elo_ratings(games, stretch)
    assert collect_by_season_and_team(result, "rating") == pytest.approx(
        compute_expected_ratings(replay_elo, games), abs=1e-8
    )
    assert collect_by_season_and_team(result, "games") == compute_expected_ratings(
        count_games, games
    )


@pytest.mark.parametrize("stretches", [5, 45])
def test_elo_processes_each_game_once_regardless_of_chunk_size(
    spark, large_sample_dir, monkeypatch, stretches
):
    games = read_games(spark, large_sample_dir)
    original_play = elo._play
    processed_count = spark.sparkContext.accumulator(0)

    def play_spy(group_games, state):
        processed_count.add(len(group_games))
        return original_play(group_games, state)

    monkeypatch.setattr(elo, "_play", play_spy)
    season_sizes = [len(played) for played in group_games_by_season(games).values()]
    result = collect_by_season_and_team(
        compute_elo_ratings(games, -(-max(season_sizes) // stretches)), "rating"
    )
    assert result == pytest.approx(
        compute_expected_ratings(replay_elo, games), abs=1e-8
    )
    assert processed_count.value == sum(season_sizes)


def test_elo_processes_connected_components_separately(spark, monkeypatch):
    pairs = [("A", "B"), ("X", "Y"), ("B", "C"), ("Y", "X")]
    games = game_results(
        make_df(
            spark,
            "shots",
            [
                row
                for n, pair in enumerate(pairs)
                for row in make_game_shots(n, *pair, [60])
            ],
        )
    )
    original_play = elo._play
    group_count = spark.sparkContext.accumulator(0)

    def play_spy(group_games, state):
        group_count.add(1)
        return original_play(group_games, state)

    monkeypatch.setattr(elo, "_play", play_spy)
    assert collect_by_season_and_team(
        compute_elo_ratings(games), "rating"
    ) == pytest.approx(compute_expected_ratings(replay_elo, games), abs=1e-8)
    assert group_count.value == 2


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_margin_ratings_match_least_squares_solution(spark, request, tables):
    def compute_mean_margins(played):
        total_margins = {
            team: sum(m * ((team == h) - (team == a)) for h, a, m in played)
            for team in get_team_codes(played)
        }
        return {
            team: total_margins[team] / count
            for team, count in count_games(played).items()
        }

    games = read_games(spark, request.getfixturevalue(tables))
    result = ratings.compute_margin_ratings(games)
    assert collect_by_season_and_team(result, "rating") == pytest.approx(
        compute_expected_ratings(solve_margins, games), abs=1e-6
    )
    assert collect_by_season_and_team(result, "mean_margin") == pytest.approx(
        compute_expected_ratings(compute_mean_margins, games)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_pagerank_scores_match_linear_system_solution(spark, request, tables):
    games = read_games(spark, request.getfixturevalue(tables))
    scores = collect_by_season_and_team(ratings.compute_pagerank_scores(games), "score")
    assert scores == pytest.approx(
        compute_expected_ratings(solve_win_graph, games), rel=1e-8
    )


def test_season_with_only_draws_gives_equal_ratings(spark, as_if_large):
    games = game_results(make_df(spark, "shots", make_game_shots(1, "AAA", "BBB")))
    assert (
        collect_sorted_rows(ratings.compute_margin_ratings(games), "rating")
        == [(100.0,)] * 2
    )
    assert (
        collect_sorted_rows(ratings.compute_pagerank_scores(games), "defeats", "score")
        == [(0, 0.5)] * 2
    )


def test_components_match_sql(spark, rough_dir):
    assert_matches_sql(
        schedule_components(spark, rough_dir), "schedule_components", rough_dir
    )


def test_component_labels_propagate_along_long_chains(spark, as_if_large):
    nodes = random.Random(3).sample([f"T{i}" for i in range(300)], 300)
    chains = [nodes[:200], nodes[200:299], [nodes[299]] * 2]
    edges = [(1, *endpoints) for chain in chains for endpoints in zip(chain, chain[1:])]
    labels = connected_components(
        spark.createDataFrame(edges, "graph int, source string, target string"),
        ["graph"],
    )
    assert collect_sorted_rows(labels, "node", "component") == sorted(
        {(node, min(chain)) for chain in chains for node in chain}
    )


def test_connected_components_converges_on_high_diameter_graph(spark):
    edges = spark.range(20_000).selectExpr(
        "lpad(id, 6, '0') AS source", "lpad(id + 1, 6, '0') AS target"
    )
    labels = connected_components(edges)
    assert collect_sorted_rows(labels.groupBy("component").count()) == [
        ("000000", 20_001)
    ]


def test_hub_with_chunked_edges_sends_to_each_neighbour_once(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(flows, "EDGES_PER_PIECE", 7)
    spokes = [f"T{i:02}" for i in range(50)]
    edge_rows = [("HUB", spoke, 2) for spoke in spokes] + [
        (spoke, "HUB", 1) for spoke in spokes
    ]
    node_values = [("HUB", 10.0), ("LONE", 5.0), *((spoke, 1.0) for spoke in spokes)]
    with flows.flows_along(
        spark.createDataFrame(edge_rows, "source string, target string, weight long")
    ) as send:
        received = collect_sorted_rows(
            send(spark.createDataFrame(node_values, "node string, x double"), col("x")),
            "node",
            "received",
        )
    assert received == [("HUB", 50.0), *((spoke, 20.0) for spoke in spokes)]


def test_least_squares_iterations_do_not_broadcast_nodes(spark, monkeypatch):
    def materialize_spy(df, **metrics):
        plans.append(executed_plan(df))
        return original_materialize(df, **metrics)

    plans = []
    original_materialize = least_squares.materialize_measured
    monkeypatch.setattr(least_squares, "materialize_measured", materialize_spy)
    edge_rows = [("AAA", "BBB", 1, 3), ("BBB", "AAA", 1, -3)]
    edges = spark.createDataFrame(
        edge_rows, "source string, target string, weight long, difference long"
    )
    assert dict(
        collect_sorted_rows(least_squares.fit_differences(edges))
    ) == pytest.approx({"AAA": 1, "BBB": -1})
    assert plans and not any(
        re.search("BroadcastHashJoin .*Inner", plan) for plan in plans
    )
