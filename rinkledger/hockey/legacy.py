"""Legacy scoring rules, used to reconcile with figures that were published under them.

They differ from the standard rules in five ways:

* a goalless game has a null last-goal time, instead of 0;
* a goalless game earns the away team no points, instead of one;
* a tied game is labelled with the away team, instead of no winner;
* a tied playoff game is a loss for both teams, instead of for neither;
* a winless team has a null team code in the loss counts and no row in the standings, so it never ranks last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from rinkledger.functions.scoring import PointsScheme
from rinkledger.functions.shots import GAME_KEY, goal_time
from rinkledger.hockey import games as standard_games
from rinkledger.hockey import playoffs as standard_playoffs
from rinkledger.hockey import standings as standard_standings


class LegacyPoints(PointsScheme):
    """Standard points scheme, except that the away team gets no points when the last-goal time is null."""

    def award(self, side: Column, margin: Column, last_goal_time: Column) -> Column:
        standard_points = super().award(side, margin, last_goal_time)
        return when((side == "AWAY") & last_goal_time.isNull(), 0).otherwise(
            standard_points
        )


def game_results(shots: DataFrame) -> DataFrame:
    """Aggregate shots to one row per game, as input to the functions below. Goalless games have a null `lastGoalTime`."""
    return shots.groupBy(*GAME_KEY).agg(
        *standard_games.goal_count_aggs(), F.max(goal_time()).alias("lastGoalTime")
    )


def game_points(games: DataFrame) -> DataFrame:
    """Return regular-season games with points, labelled with the away team unless the home team won."""
    points = standard_games.game_points(games, LegacyPoints())
    return points.withColumn("teamCode", coalesce("teamCode", "awayTeamCode"))


def playoff_records(games: DataFrame) -> DataFrame:
    """Compute playoff records, counting every game not won as a loss."""
    return standard_playoffs.playoff_records(games).withColumn(
        "losses", col("games") - col("wins")
    )


def compute_season_totals(games: DataFrame) -> DataFrame:
    """Compute games played, goals and legacy points per team and season, including winless teams."""
    return standard_standings.season_totals(_compute_legacy_standings(games))


def count_losses(games: DataFrame) -> DataFrame:
    """Count losses per team and season, with a null `teamCode` for each winless team."""
    masked_team_code = when(col("wins") > 0, col("teamCode"))
    return standard_standings.loss_counts(
        _compute_legacy_standings(games).withColumn("teamCode", masked_team_code)
    )


def standings(games: DataFrame) -> DataFrame:
    """Compute standings for teams with at least one win. Games against winless teams still count."""
    return _compute_legacy_standings(games).filter("wins > 0")


def _compute_legacy_standings(games: DataFrame) -> DataFrame:
    return standard_standings.standings(games, scheme=LegacyPoints())
