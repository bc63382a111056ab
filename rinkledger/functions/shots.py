"""Constants and column expressions for the shot log. All string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Game ids repeat across seasons and some rows mislabel their game, so the key needs all five columns.
GAME_KEY = ("season", "game_id", "homeTeamCode", "awayTeamCode", "isPlayOffGame")
TEAM_SEASON_KEY = ("season", "teamCode")

# The documented values of the columns team, event, location and shotType.
SIDES = ("HOME", "AWAY")
EVENTS = ("SHOT", "GOAL", "MISS")
ZONES = ("HOMEZONE", "AWAYZONE", "Neu. Zone")
SHOT_TYPES = ("Wrist", "Slap", "Snap", "Backhand", "Tip", "Deflection", "Wrap")

# Game clock: three periods, plus at most five minutes of extra time in the regular season.
PERIOD_SECONDS = 1200
REGULATION_SECONDS = 3600
REGULAR_GAME_LIMIT_SECONDS = 3900


def is_goal(side: str | None = None) -> Column:
    """Return whether the row is a goal, restricted to `side` if given."""
    return expr(
        "event = 'GOAL'" if side is None else f"event = 'GOAL' AND team = '{side}'"
    )


def has_known_event() -> Column:
    return col("event").isin(*EVENTS)


def has_known_side() -> Column:
    return col("team").isin(*SIDES)


def is_attempt() -> Column:
    """Return whether the row has both a known side and a known event type."""
    return has_known_side() & has_known_event()


def is_regular() -> Column:
    return expr("isPlayOffGame = 0")


def is_playoff() -> Column:
    return expr("isPlayOffGame = 1")


def goal_time() -> Column:
    """Return the time of a goal, defaulting to 0 if missing; null for non-goal rows."""
    return when(is_goal(), coalesce("time", lit(0)))


def home_lead() -> Column:
    """Return the home side's scoreboard lead before the shot; null if either score is null."""
    return expr("bigint(homeTeamGoals) - awayTeamGoals")
