"""DuckDB SQL equivalents of the legacy jobs, expressed as adjustments to the standard queries."""

from rinkledger.plans.inputs_sql import (
    MATCHUP_KEY,
    GAME_KEY,
    LEAGUE_CTES,
    PERIOD_SALES_CTE,
)
from rinkledger.plans.league_sql import PLAYOFF_RECORDS
from rinkledger.plans.sales_sql import build_top_publisher_years_query

_ALL_TEAM_STANDINGS = f"""
WITH {LEAGUE_CTES},
withheld AS (
    SELECT season, teamCode, count(*) FILTER (side = 'AWAY' AND goalTime IS NULL) AS lost FROM regular GROUP BY ALL
)
SELECT standings.* REPLACE (points - lost AS points) FROM standings JOIN withheld USING (season, teamCode)"""

LEGACY_GAME_RESULTS = f"WITH {LEAGUE_CTES} SELECT {GAME_KEY}, homeGoals, awayGoals, goalTime AS lastGoalTime FROM games"

LEGACY_GAME_POINTS = f"""
WITH {LEAGUE_CTES}
SELECT {MATCHUP_KEY}, homeGoals, awayGoals, goalTime AS lastGoalTime,
       first(teamCode ORDER BY goalsFor DESC, side) AS teamCode,
       max(points) FILTER (side = 'HOME') AS home_points,
       coalesce(max(points) FILTER (side = 'AWAY' AND goalTime IS NOT NULL), 0) AS away_points
FROM regular
GROUP BY ALL"""

LEGACY_GAME_WINNERS = (
    f"SELECT {MATCHUP_KEY}, homeGoals, awayGoals, teamCode FROM ({LEGACY_GAME_POINTS})"
)

LEGACY_PLAYOFF_RECORDS = (
    f"SELECT * REPLACE (games - wins AS losses) FROM ({PLAYOFF_RECORDS})"
)

LEGACY_TEAM_SEASON_TOTALS = f"""
SELECT season, teamCode, games AS gamesPlayed, goalsScored, goalsConceded, points FROM ({_ALL_TEAM_STANDINGS})"""

LEGACY_TEAM_LOSSES = f"""
SELECT season, if(wins > 0, teamCode, NULL) AS teamCode, losses AS totalLosses FROM ({_ALL_TEAM_STANDINGS})"""

LEGACY_STANDINGS = f"FROM ({_ALL_TEAM_STANDINGS}) WHERE wins > 0"

LEGACY_WORST_TEAMS = (
    f"{LEGACY_STANDINGS} QUALIFY points = min(points) OVER (PARTITION BY season)"
)

LEGACY_TOP_PUBLISHER_YEARLY_SALES = f"""
WITH {PERIOD_SALES_CTE}, reported AS (SELECT * FROM sales WHERE eu IS NOT NULL)
{build_top_publisher_years_query("reported")}"""
