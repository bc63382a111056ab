"""Tests for game results, points and standings against hand-calculated values for two small seasons."""

import pytest
from pyspark.sql.functions import col, expr

from rinkledger.functions.scoring import PointsScheme
from rinkledger.hockey import form, game_flow, legacy, playoffs, standings
from rinkledger.hockey.games import game_points, game_results, non_regulation_games
from rinkledger.hockey.shooting import flag_rebounds
from tests.support import make_df, make_game_shots, goal, collect_sorted_rows, make_shot

SHOTS = [
    *make_game_shots(1, "AAA", "BBB", [100, 3600], [900], season=2021),
    *make_game_shots(2, "BBB", "AAA", [3601], season=2021),
    *make_game_shots(3, "AAA", "BBB", season=2021),
    *make_game_shots(4, "CCC", "AAA", [], [1200], season=2021),
    *make_game_shots(5, "BBB", "CCC", [200], [3000], season=2021),
    *make_game_shots(31, "AAA", "BBB", [4500], season=2021, isPlayOffGame=1),
    *make_game_shots(32, "BBB", "AAA", [700], season=2021, isPlayOffGame=1),
    *make_game_shots(1, "AAA", "BBB", [], [3700]),
    *make_game_shots(2, "BBB", "AAA", [], [3650]),
    *make_game_shots(3, "AAA", "BBB", [500], [3750]),
    *make_game_shots(4, "CCC", "AAA", [None]),
    *make_game_shots(5, "CCC", "BBB", [60]),
    *make_game_shots(31, "AAA", "CCC", [], [300], isPlayOffGame=1),
    *make_game_shots(32, "CCC", "AAA", [400], [800], isPlayOffGame=1),
]


@pytest.fixture(scope="module")
def games(spark):
    return game_results(make_df(spark, "shots", SHOTS))


@pytest.fixture(scope="module")
def legacy_games(spark):
    return legacy.game_results(make_df(spark, "shots", SHOTS))


def test_points_for_each_result_type(games):
    columns = (
        "season",
        "game_id",
        "lastGoalTime",
        "teamCode",
        "home_points",
        "away_points",
    )
    assert collect_sorted_rows(game_points(games), *columns) == [
        (2021, 1, 3600, "AAA", 3, 0),
        (2021, 2, 3601, "BBB", 2, 1),
        (2021, 3, 0, None, 1, 1),
        (2021, 4, 1200, "AAA", 0, 3),
        (2021, 5, 3000, None, 1, 1),
        (2022, 1, 3700, "BBB", 1, 2),
        (2022, 2, 3650, "AAA", 1, 2),
        (2022, 3, 3750, None, 0, 0),
        (2022, 4, 0, "CCC", 3, 0),
        (2022, 5, 60, "CCC", 3, 0),
    ]


def test_custom_scheme_sets_points_and_regulation_length(games):
    scheme = PointsScheme(win=5, loss=-1, level=2, regulation_seconds=3700)
    points_df = game_points(games.filter("season = 2021 AND game_id IN (2, 3)"), scheme)
    assert collect_sorted_rows(points_df, "game_id", "home_points", "away_points") == [
        (2, 5, -1),
        (3, 2, 2),
    ]


def test_standings(games):
    assert collect_sorted_rows(standings.standings(games)) == [
        (2021, "AAA", 4, 2, 2, 3, 2, 8),
        (2021, "BBB", 4, 1, 3, 3, 3, 4),
        (2021, "CCC", 2, 0, 2, 1, 2, 1),
        (2022, "AAA", 4, 1, 3, 2, 3, 3),
        (2022, "BBB", 4, 1, 3, 2, 3, 3),
        (2022, "CCC", 2, 2, 0, 2, 0, 6),
    ]


def test_worst_teams_include_ties_but_season_lookup_returns_one(games):
    standings_df = standings.standings(games)
    assert collect_sorted_rows(
        standings.get_worst_teams(standings_df), "season", "teamCode"
    ) == [(2021, "CCC"), (2022, "AAA"), (2022, "BBB")]
    assert collect_sorted_rows(
        standings.get_worst_team_in_season(standings_df, 2022), "teamCode"
    ) == [("AAA",)]
    assert (
        collect_sorted_rows(standings.get_worst_team_in_season(standings_df, 1999))
        == []
    )


def test_fully_tied_teams_share_rank(games):
    ranked_df = standings.rank_standings(standings.standings(games)).filter(
        "season = 2022"
    )
    assert collect_sorted_rows(ranked_df, "teamCode", "position", "points_behind") == [
        ("AAA", 2, 3),
        ("BBB", 2, 3),
        ("CCC", 1, 0),
    ]


def test_playoff_records_and_best_teams(games):
    records_df = playoffs.playoff_records(games)
    assert collect_sorted_rows(records_df) == [
        (2021, "AAA", 2, 1, 1),
        (2021, "BBB", 2, 1, 1),
        (2022, "AAA", 2, 0, 1),
        (2022, "CCC", 2, 1, 0),
    ]
    assert collect_sorted_rows(
        playoffs.get_best_teams(records_df), "season", "teamCode"
    ) == [(2021, "AAA"), (2022, "CCC")]


def test_non_regulation_games_include_overtime_and_ties(games):
    assert collect_sorted_rows(non_regulation_games(games, "BBB", 2021), "game_id") == [
        (2,),
        (3,),
        (5,),
    ]


def test_legacy_rules_give_away_team_no_points_in_scoreless_game(legacy_games):
    scoreless_df = legacy.game_points(legacy_games).filter(
        "season = 2021 AND game_id = 3"
    )
    assert collect_sorted_rows(
        scoreless_df, "lastGoalTime", "teamCode", "home_points", "away_points"
    ) == [(None, "BBB", 1, 0)]


def test_legacy_rules_count_tied_playoff_game_as_two_losses(legacy_games):
    assert collect_sorted_rows(
        legacy.playoff_records(legacy_games).filter("season = 2022"), "losses"
    ) == [(1,), (2,)]


def test_legacy_rules_drop_winless_teams(legacy_games):
    season_df = legacy_games.filter("season = 2021")
    assert collect_sorted_rows(legacy.count_losses(season_df)) == [
        (2021, None, 2),
        (2021, "AAA", 2),
        (2021, "BBB", 3),
    ]
    assert collect_sorted_rows(
        standings.get_worst_teams(legacy.standings(season_df)), "teamCode", "points"
    ) == [("BBB", 3)]


def test_swapping_home_and_away_leaves_standings_unchanged(spark, games):
    swapped_columns = {
        "homeTeamCode": col("awayTeamCode"),
        "awayTeamCode": col("homeTeamCode"),
        "team": expr("if(team = 'HOME', 'AWAY', 'HOME')"),
    }
    swapped_df = game_results(
        make_df(spark, "shots", SHOTS).withColumns(swapped_columns)
    )
    assert collect_sorted_rows(standings.standings(swapped_df)) == collect_sorted_rows(
        standings.standings(games)
    )


def test_goal_with_invalid_team_is_not_counted_but_sets_last_goal_time(spark):
    shots_df = make_df(
        spark, "shots", [goal("home", time=3700), make_shot(event="goal", time=3800)]
    )
    assert collect_sorted_rows(
        game_results(shots_df), "homeGoals", "awayGoals", "lastGoalTime"
    ) == [(0, 0, 3700)]


def test_streaks(games):
    assert collect_sorted_rows(
        form.compute_longest_streaks(games).filter("season = 2021")
    ) == [
        (2021, "AAA", 1, 2, 1),
        (2021, "BBB", 1, 2, -2),
        (2021, "CCC", 0, 2, -2),
    ]


def test_playoff_series_round_and_winner(spark):
    matchups = (
        [("AAA", "BBB")] * 4
        + [("DDD", "CCC")] * 4
        + [("AAA", "DDD")] * 3
        + [("DDD", "AAA")]
    )
    shots = [
        row
        for game_id, teams in enumerate(matchups)
        for row in make_game_shots(game_id, *teams, [5], isPlayOffGame=1)
    ]
    series_df = playoffs.compute_playoff_series(
        game_results(make_df(spark, "shots", shots))
    )
    assert collect_sorted_rows(
        series_df, "round_no", "team_a", "team_b", "wins_a", "wins_b", "winner"
    ) == [
        (1, "AAA", "BBB", 4, 0, "AAA"),
        (1, "CCC", "DDD", 0, 4, "DDD"),
        (2, "AAA", "DDD", 3, 1, None),
    ]


def test_lead_stats(spark):
    duplicate_goals = [goal("AWAY", game_id=3, time=20)] * 3
    shots = [
        *make_game_shots(1, "AAA", "BBB", [30, 40, 50], [10, 20]),
        *make_game_shots(2, "AAA", "BBB", [10, 30], [20, 40]),
        *make_game_shots(3, "AAA", "BBB", [10]),
        *duplicate_goals,
        *make_game_shots(4, "AAA", "BBB"),
    ]
    lead_stats_df = game_flow.compute_lead_stats(make_df(spark, "shots", shots))
    assert collect_sorted_rows(
        lead_stats_df.drop("season", "homeTeamCode", "awayTeamCode", "isPlayOffGame")
    ) == [
        (1, "AWAY", 1, 2, 1, 2),
        (2, "HOME", 1, 0, 0, None),
        (3, "HOME", 1, 2, 1, 1),
        (4, None, 0, 0, 0, None),
    ]


def test_rebound_directly_follows_saved_shot_by_same_team(spark):
    shots = [
        make_shot(shotID=1, time=None),
        make_shot(shotID=2, time=1),
        make_shot(shotID=3, time=28),
        make_shot(shotID=4, time=31, event="MISS"),
        make_shot(shotID=5, time=32),
        make_shot(shotID=6, time=32, team="AWAY"),
        make_shot(shotID=7, time=33),
        make_shot(shotID=8, time=37),
    ]
    flagged_df = flag_rebounds(make_df(spark, "shots", shots * 2))
    assert collect_sorted_rows(flagged_df, "shotID", "is_rebound") == [
        (shot_id, shot_id == 4) for shot_id in range(1, 9)
    ]
