"""Jobs for standings, playoffs and team form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkledger.functions.scoring import PointsScheme
from rinkledger.hockey import form, matchups, playoffs, standings
from rinkledger.operators import totals
from rinkledger.plans.inputs import read_games, read_shots
from rinkledger.plans.reporting import print_record, log_row_count
from rinkledger.storage.workspace import materialize

LATEST_SEASON = 2022


def regular_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each regular season: games, wins, losses, goals and points per team."""
    return log_row_count(_read_standings(spark, data_dir), "rows of standings").orderBy(
        "season", "teamCode"
    )


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regular-season games, goals and points by team and season."""
    return standings.season_totals(_read_standings(spark, data_dir))


def team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season wins by team and season, excluding winless teams."""
    return standings.count_wins(_read_standings(spark, data_dir))


def team_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season losses (all games not won) by team and season."""
    return standings.loss_counts(_read_standings(spark, data_dir))


def worst_regular_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the teams with the fewest points in each regular season."""
    return standings.get_worst_teams(_read_standings(spark, data_dir))


def worst_regular_team_in_season(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Return the record of the worst regular-season team in the given season."""
    return standings.get_worst_team_in_season(_read_standings(spark, data_dir), season)


def playoff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playoff games, wins and losses by team and season."""
    return log_row_count(
        _read_playoff_records(spark, data_dir), "playoff records"
    ).orderBy("season", "teamCode")


def best_playoff_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record of the team with the most playoff wins in each season."""
    return playoffs.get_best_teams(_read_playoff_records(spark, data_dir))


def best_playoff_team_in_season(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Return the record of the best playoff team in the given season."""
    return playoffs.get_best_team_in_season(
        _read_playoff_records(spark, data_dir), season
    )


def season_report(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Print and return the given season's best playoff team and worst regular-season team."""
    games = materialize(read_games(spark, data_dir).filter(col("season") == season))
    best_team = playoffs.get_best_team_in_season(
        playoffs.playoff_records(games), season
    )
    worst_team = standings.get_worst_team_in_season(standings.standings(games), season)
    report = materialize(
        best_team.selectExpr("'best_playoff' AS title", "*").unionByName(
            worst_team.selectExpr("'worst_regular' AS title", "*"),
            allowMissingColumns=True,
        )
    )
    for record in report.take(2):
        print_record(record)
    return report


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the shot log, games, playoff records and standings without publishing a table."""
    games = materialize(read_games(spark, data_dir))
    return totals.row_counts(
        {
            "shots": read_shots(spark, data_dir),
            "games": games,
            "playoff_records": playoffs.playoff_records(games),
            "standings": standings.standings(games),
        }
    )


def league_table_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each regular season, with tie-breakers and points behind the leader."""
    return standings.rank_standings(_read_standings(spark, data_dir))


def points_system_comparison(
    spark: SparkSession, data_dir: str, points_per_win: int = 2
) -> DataFrame:
    """Compare the standings with an alternative in which a regulation win earns `points_per_win` points."""
    return standings.compare_schemes(
        read_games(spark, data_dir), PointsScheme(win=points_per_win)
    )


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home and away regular-season records."""
    return standings.home_away_splits(read_games(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each team's points per game between consecutive regular seasons."""
    return standings.season_over_season(_read_standings(spark, data_dir))


def season_scoring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scoring, home advantage and overtime per season for regular-season and playoff games."""
    return standings.compute_scoring_trends(read_games(spark, data_dir))


def shootout_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's shootout wins and losses. The standings treat these games as losses for both teams."""
    return standings.shootout_records(read_shots(spark, data_dir, "homeTeamWon"))


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points game by game, with cumulative and rolling ten-game totals."""
    return form.standings_progression(read_games(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning and losing streaks per regular season."""
    return form.compute_longest_streaks(read_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for every pair of teams that have played each other."""
    return matchups.head_to_head(read_games(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's regular-season strength of schedule from its opponents' results against other teams."""
    return matchups.strength_of_schedule(read_games(spark, data_dir))


def playoff_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's best-of-seven series with their round and winner."""
    return playoffs.compute_playoff_series(read_games(spark, data_dir))


def playoff_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's regular-season position with its playoff record, if any."""
    return playoffs.playoff_qualification(read_games(spark, data_dir))


def _read_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.standings(read_games(spark, data_dir))


def _read_playoff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return playoffs.playoff_records(read_games(spark, data_dir))
