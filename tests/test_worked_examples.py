"""Test jobs on small tables against manually calculated results."""

from datetime import date

import pytest

from rinkledger.plans.catalog import JOBS
from tests.support import (
    make_game_shots,
    goal,
    make_feed_message,
    collect_sorted_rows,
    make_shot,
    write_tables,
)

# In 2022, A earns 3 + 0 + 1 points, B earns 0 + 2 + 1 + 2, and C earns 1 + 3 + 1.
LEAGUE_GAMES = [
    *make_game_shots(1, "A", "B", [100, 1300], [2500]),
    *make_game_shots(2, "B", "C", [100, 3700], [200]),
    *make_game_shots(3, "C", "A", [3600]),
    *make_game_shots(4, "B", "A"),
    *make_game_shots(5, "C", "B", [], [3601]),
    *make_game_shots(6, "C", "A", [10, 20, 30], isPlayOffGame=1),
    *make_game_shots(7, "D", "C", isPlayOffGame=1),
    *make_game_shots(1, "A", "D", [], [50], season=2021),
    *make_game_shots(1, "B", "A", [50], season=2020),
]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("league"), shots=LEAGUE_GAMES)
    return lambda job: JOBS[job](spark, data_dir)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def latest(df):
    return collect_sorted_rows(df.filter("season = 2022").drop("season"))


def sales(*rows):
    return [
        dict(zip(("Publisher", "Year", "EU_Sales", "Global_Sales"), row))
        for row in rows
    ]


def test_strength_of_schedule(league):
    # Points per game against the remaining team: A earns 0 against C and 2 against B; B earns 2 and 0.5; C earns 1 and 3.
    strengths = league("strength_of_schedule")
    assert latest(strengths) == [
        ("A", 3, 3, pytest.approx(5 / 3)),
        ("B", 4, 4, 1.5),
        ("C", 3, 3, 1.0),
    ]
    assert collect_sorted_rows(strengths.filter("season = 2021")) == [
        (2021, "A", 1, 0, None),
        (2021, "D", 1, 0, None),
    ]


def test_standings_progression(league, run):
    assert latest(league("standings_progression").filter("teamCode = 'B'")) == [
        ("B", 1, 1, "A", 0, 0, 0),
        ("B", 2, 2, "C", 2, 2, 2),
        ("B", 3, 4, "A", 1, 3, 3),
        ("B", 4, 5, "C", 2, 5, 5),
    ]
    win_then_draws = make_game_shots(0, "A", "B", [5]) + [
        row for game_id in range(1, 11) for row in make_game_shots(game_id, "A", "B")
    ]
    progression = run("standings_progression", shots=win_then_draws).filter(
        "teamCode = 'A' AND game_no >= 10"
    )
    assert collect_sorted_rows(
        progression, "game_no", "total_points", "last_ten_points"
    ) == [(10, 12, 12), (11, 13, 10)]


def test_head_to_head(league):
    assert collect_sorted_rows(league("head_to_head")) == [
        ("A", "B", 3, 1, 1, 1, 2, 2, 2020, 2022),
        ("A", "C", 2, 0, 2, 0, 0, 4, 2022, 2022),
        ("A", "D", 1, 0, 1, 0, 0, 1, 2021, 2021),
        ("B", "C", 2, 2, 0, 0, 3, 1, 2022, 2022),
        ("C", "D", 1, 0, 0, 1, 0, 0, 2022, 2022),
    ]


def test_home_away_splits(league):
    splits = league("home_away_splits")
    assert latest(splits) == [
        ("A", 1, 1, 3, 2, 0, 1, 2.5),
        ("B", 2, 1, 3, 2, 1, 2, 0.5),
        ("C", 2, 1, 4, 1, 0, 1, 1.0),
    ]
    assert collect_sorted_rows(splits.filter("teamCode = 'D'")) == [
        (2021, "D", 0, 0, 0, 1, 1, 3, None)
    ]


def test_season_over_season(league):
    assert latest(league("season_over_season")) == [
        ("A", 3, 4 / 3, 0.0, 4 / 3),
        ("B", 4, 1.25, None, None),
        ("C", 3, 5 / 3, None, None),
    ]


def test_season_scoring_trends(league):
    assert latest(league("season_scoring_trends")) == [
        (0, 5, 1, 1.6, 0.6, 0.2, 0.4),
        (1, 2, 1, 1.5, 0.5, 0.5, 0.0),
    ]


def test_playoff_qualification(league):
    assert latest(league("playoff_qualification")) == [
        ("A", 3, 4, 3, True, 1, 0),
        ("B", 4, 5, 1, False, 0, 0),
        ("C", 3, 5, 1, True, 2, 1),
        ("D", 0, 0, None, True, 1, 0),
    ]


def test_points_system_comparison(league):
    assert latest(league("points_system_comparison")) == [
        ("A", 4, 3, 3, 3, 0),
        ("B", 5, 5, 1, 1, 0),
        ("C", 5, 4, 1, 2, -1),
    ]


def test_shootout_records(run):
    shots = (
        make_game_shots(1, "A", "B", [5], [6])
        + make_game_shots(2, "B", "A", homeTeamWon=0)
        + make_game_shots(3, "A", "B", [5])
    )
    conflicting_winner = make_game_shots(4, "A", "C") + make_game_shots(
        4, "A", "C", homeTeamWon=0
    )
    late_equaliser = make_game_shots(5, "A", "D", [5], [3700])
    records = run("shootout_records", shots=shots + conflicting_winner + late_equaliser)
    assert latest(records) == [("A", 3, 2, 0), ("B", 2, 0, 2), ("C", 1, 0, 0)]


def test_period_line_scores(run):
    line_scores = run(
        "period_line_scores",
        shots=make_game_shots(
            1, "A", "B", [None, 1200, 1201, 2400, 2401, 3600, 3600, 3601]
        ),
    )
    assert [row[5:] for row in collect_sorted_rows(line_scores)] == [
        ("AWAY", 0, 0, 0, 0, 0),
        ("HOME", 2, 2, 3, 1, 8),
    ]


def test_team_shot_shares(run):
    shots = [
        goal(),
        make_shot(),
        make_shot(event="MISS"),
        make_shot(team="AWAY"),
        make_shot(team="AWAY", event="MISS", homeTeamGoals=1),
    ]
    shots += [
        goal(awayTeamGoals=None),
        make_shot(event="BLOCK"),
        make_shot(team=None),
        make_shot(isPlayOffGame=1),
    ]
    assert latest(run("team_shot_shares", shots=shots)) == [
        ("AAA", "leading", 0, 1, 0.0, None, None),
        ("AAA", "level", 3, 1, 0.75, 0.5, 1.0),
        ("AAA", "unknown", 1, 0, 1.0, 1.0, None),
        ("BBB", "level", 1, 3, 0.25, 0.0, 0.5),
        ("BBB", "trailing", 1, 0, 1.0, None, None),
        ("BBB", "unknown", 0, 1, 0.0, None, 0.0),
    ]


def test_shot_conversion_cube(run):
    shots = [
        goal(),
        make_shot(shotType=" wrist ", season=2021),
        make_shot(shotType=" ", event="MISS"),
        make_shot(event="goal"),
    ]
    cube = run("shot_conversion_cube", shots=[*shots, make_shot(location=None)])
    assert collect_sorted_rows(cube.filter("rollup_level >= 5")) == [
        (5, None, None, None, 1, 0, 0, 0.0),
        (5, None, "WRIST", None, 3, 3, 1, 1 / 3),
        (6, None, None, None, 1, 1, 0, 0.0),
        (6, None, None, "AWAYZONE", 3, 2, 1, 1 / 3),
        (7, None, None, None, 4, 3, 1, 0.25),
    ]
    assert [
        count for _, count in collect_sorted_rows(cube.groupBy("rollup_level").count())
    ] == [4, 3, 3, 2, 3, 2, 2, 1]


def test_game_identity_conflicts(run):
    shots = [
        make_shot(shotID=1, awayTeamCode="X"),
        *[make_shot(shotID=2, isPlayOffGame=None)] * 2,
    ]
    shots += [make_shot(shotID=3), make_shot(shotID=4)]
    assert collect_sorted_rows(
        run(
            "game_identity_conflicts",
            shots=[*shots, make_shot(season=2021, homeTeamCode="Y")],
        )
    ) == [
        (2022, 1, "AAA", "BBB", None, 2, 3, True),
        (2022, 1, "AAA", "BBB", 0, 2, 3, False),
        (2022, 1, "AAA", "X", 0, 1, 3, False),
    ]


def test_missing_goal_audit(run):
    incomplete_game = [*[goal(homeTeamGoals=2)] * 2, goal("AWAY", awayTeamGoals=None)]
    complete_game = [goal(game_id=2), make_shot(game_id=2, homeTeamGoals=1)]
    assert latest(run("missing_goal_audit", shots=incomplete_game + complete_game)) == [
        (1, "AAA", "BBB", 0, 1, 1, 3, 0, 2)
    ]


def test_impossible_result_audit(run):
    shots = make_game_shots(
        1, "A", "B", [5], [3700], isPlayOffGame=1
    ) + make_game_shots(2, "A", "B", [5, 3601])
    shots += (
        make_game_shots(3, "A", "B", [], [5])
        + make_game_shots(4, "A", "B", [5, 3600])
        + make_game_shots(5, "A", "B")
    )
    assert collect_sorted_rows(
        run("impossible_result_audit", shots=shots), "game_id", "issue", "lastGoalTime"
    ) == [
        (1, "level_after_extra_goal", 3700),
        (1, "playoff_draw", 3700),
        (2, "extra_time_margin", 3601),
        (3, "winner_mismatch", 5),
    ]


def test_feed_latency_profile(run):
    feed = [
        make_feed_message(make_shot(), delay=delay)
        for delay in (-1, 0, 60, 61, 600, 601, 6 * 3600)
    ]
    assert collect_sorted_rows(
        run(
            "feed_latency_profile",
            shot_feed=[*feed, make_feed_message(make_shot(), shot_at=None)],
        )
    ) == [
        (date(2023, 10, 2), 7, 1, 1, 2, 2, 1, 601.0),
        (date(2023, 10, 3), 1, 0, 0, 0, 0, 1, 21600.0),
    ]


def test_sales_record_audit(run):
    regional_sales = dict.fromkeys(
        ("NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales"), 1.0
    )
    cases = {
        "within rounding": {"Global_Sales": 4.025},
        "region unknown": {"JP_Sales": None},
        "surplus": {"Global_Sales": 4.03},
        "negative": {"Global_Sales": -1.0},
        "placeholder": {"Year": 1900, "Platform": None},
    }
    valid_record = {"Platform": "Box", "Global_Sales": 4.0, **regional_sales}
    records = [
        {"Name": name, **valid_record, **overrides} for name, overrides in cases.items()
    ]
    assert collect_sorted_rows(
        run("sales_record_audit", game_sales=records), "Name", "issue"
    ) == [
        ("negative", "global_below_regions"),
        ("negative", "negative_figure"),
        ("placeholder", "implausible_year"),
        ("placeholder", "no_title"),
        ("surplus", "global_above_regions"),
    ]


def test_publisher_yearly_leaders(run):
    publisher_sales = [
        ("A", 2.0),
        ("A", 1.0),
        (None, 2.0),
        ("B", 1.25),
        ("C", 1.25),
        ("D", 0.5),
        ("E", None),
    ]
    records = sales(
        *((name, 2000, eu_sales) for name, eu_sales in publisher_sales),
        ("A", 2009, 0.0),
        ("A", 2010, 5.0)
    )
    assert collect_sorted_rows(run("publisher_yearly_leaders", game_sales=records)) == [
        (2000, None, 2, 2.0, 0.25),
        (2000, "A", 1, 3.0, 0.375),
        (2000, "B", 3, 1.25, 0.15625),
        (2000, "C", 3, 1.25, 0.15625),
        (2009, "A", 1, 0.0, None),
    ]


def test_publisher_yearly_growth(run):
    yearly_sales = [
        (1999, 9.0, 9.0),
        (2000, 0.1, 1.0),
        (2001, 0.3, None),
        (2002, None, 2.0),
        *[(2004, 0.5, 1.0)] * 2,
    ]
    assert collect_sorted_rows(
        run(
            "publisher_yearly_growth",
            game_sales=sales(*(("A", *row) for row in yearly_sales)),
        )
    ) == [
        ("A", 2000, 0.1, 1.0, None, 0.1),
        ("A", 2001, 0.3, None, 0.2, 0.4),
        ("A", 2002, None, 2.0, None, 0.4),
        ("A", 2004, 1.0, 2.0, None, 1.4),
    ]
