import math
from collections import Counter
from itertools import product

import pytest

from rinkledger.hockey.games import game_results
from rinkledger.hockey.simulation import simulate_seasons
from rinkledger.plans.inputs import read_games
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_df,
    make_game_shots,
    collect_sorted_rows,
)

SCORES = [
    ("AAA", "BBB", 4, 1),
    ("BBB", "CCC", 2, 2),
    ("CCC", "AAA", 0, 1),
    ("BBB", "AAA", 3, 2),
]


def compute_exact_expectations():
    """Compute each team's game count, expected points and last-place probability by enumerating all outcomes."""
    team_games = [(home, a, b) for home, _, a, b in SCORES] + [
        (away, b, a) for _, away, a, b in SCORES
    ]
    game_counts = Counter(team for team, *_ in team_games)

    def compute_goal_probs(team, opponent):
        avg_scored = (
            sum(goals_for for name, goals_for, _ in team_games if name == team)
            / game_counts[team]
        )
        avg_conceded = (
            sum(
                goals_against
                for name, _, goals_against in team_games
                if name == opponent
            )
            / game_counts[opponent]
        )
        mean = (avg_scored + avg_conceded) / 2
        return enumerate(
            math.exp(-mean) * mean**goals / math.factorial(goals) for goals in range(30)
        )

    def compute_outcome_probs(home, away):
        probs = Counter()
        for (a, p), (b, q) in product(
            compute_goal_probs(home, away), compute_goal_probs(away, home)
        ):
            probs[(home,) * 3 if a > b else (away,) * 3 if a < b else (home, away)] += (
                p * q
            )
        return probs.items()

    expected_points = Counter()
    last_place_probs = Counter()
    for season in product(
        *(compute_outcome_probs(home, away) for home, away, *_ in SCORES)
    ):
        points, season_prob = Counter(
            team for outcome, _ in season for team in outcome
        ), math.prod(p for _, p in season)
        last_place_teams = [
            team
            for team in game_counts
            if points[team] == min(points[other] for other in game_counts)
        ]
        expected_points.update(
            {team: season_prob * points[team] for team in game_counts}
        )
        last_place_probs.update(
            dict.fromkeys(last_place_teams, season_prob / len(last_place_teams))
        )
    return game_counts, expected_points, last_place_probs


def test_simulation_converges_to_exact_expectations(spark):
    shots = [
        row
        for i, (home, away, a, b) in enumerate(SCORES)
        for row in make_game_shots(i, home, away, [5] * a, [5] * b)
    ]
    shots += make_game_shots(8, "AAA", "AAA", [5]) + make_game_shots(
        9, "AAA", "DDD", [5], isPlayOffGame=1
    )
    result = simulate_seasons(
        game_results(make_df(spark, "shots", shots)), replays=40_000
    )
    game_counts, expected_points, last_place_probs = compute_exact_expectations()
    assert dict(collect_sorted_rows(result, "teamCode", "games")) == game_counts
    assert dict(
        collect_sorted_rows(result, "teamCode", "expected_points")
    ) == pytest.approx(dict(expected_points), abs=0.05)
    assert dict(
        collect_sorted_rows(result, "teamCode", "last_chance")
    ) == pytest.approx(dict(last_place_probs), abs=0.01)


def test_teams_that_never_score_share_last_place(spark):
    result = simulate_seasons(
        game_results(make_df(spark, "shots", make_game_shots(1, "AAA", "BBB"))),
        replays=3,
    )
    assert collect_sorted_rows(result) == [
        (2022, "AAA", 1, 1.0, 0.5),
        (2022, "BBB", 1, 1.0, 0.5),
    ]


def test_simulation_is_deterministic_per_seed_and_last_place_probabilities_sum_to_one(
    spark, sample_dir, configure
):
    games = read_games(spark, sample_dir)
    baseline = simulate_seasons(games, replays=50, seed=1)
    assert [
        total
        for _, total in collect_sorted_rows(
            baseline.groupBy("season").sum("last_chance")
        )
    ] == pytest.approx([1] * 12)
    configure(LARGE_INPUT_SETTINGS)
    assert collect_sorted_rows(
        simulate_seasons(games.repartition(5), 50, seed=1)
    ) == collect_sorted_rows(baseline)
    assert collect_sorted_rows(
        simulate_seasons(games, 50, seed=2)
    ) != collect_sorted_rows(baseline)
