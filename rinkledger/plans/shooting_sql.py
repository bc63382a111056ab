"""DuckDB reference queries for the exact (non-approximate) shooting jobs."""

from rinkledger.plans.inputs_sql import GAME_KEY

_IS_SHOT_ATTEMPT = "team IN ('HOME', 'AWAY') AND event IN ('SHOT', 'MISS', 'GOAL')"

TEAM_SHOT_SHARES = f"""
WITH attempts AS (SELECT * FROM shots WHERE isPlayOffGame = 0 AND {_IS_SHOT_ATTEMPT}),
views AS (
    SELECT season, homeTeamCode AS teamCode, team = 'HOME' AS own, event,
           homeTeamGoals AS scored, awayTeamGoals AS conceded
    FROM attempts
    UNION ALL
    SELECT season, awayTeamCode, team = 'AWAY', event, awayTeamGoals, homeTeamGoals FROM attempts
)
SELECT season, teamCode,
       CASE WHEN scored > conceded THEN 'leading' WHEN scored = conceded THEN 'level'
            WHEN scored < conceded THEN 'trailing' ELSE 'unknown' END AS score_state,
       count(*) FILTER (own) AS attempts_for,
       count(*) FILTER (NOT own) AS attempts_against,
       avg(own::INT) AS attempt_share,
       avg((event = 'GOAL')::INT) FILTER (own AND event <> 'MISS') AS shooting_rate,
       avg((event = 'SHOT')::INT) FILTER (NOT own AND event <> 'MISS') AS save_rate
FROM views
GROUP BY ALL"""

SHOT_CONVERSION_CUBE = """
WITH labelled AS (
    SELECT season, event, nullif(upper(trim(shotType, ' ')), '') AS shotType,
           nullif(upper(trim(location, ' ')), '') AS location
    FROM shots
    WHERE event IN ('SHOT', 'MISS', 'GOAL')
)
SELECT grouping(season, shotType, location)::INT AS rollup_level, season, shotType, location,
       count(*) AS attempts, count(*) FILTER (event <> 'MISS') AS on_goal,
       count(*) FILTER (event = 'GOAL') AS goals, goals / attempts AS goal_rate
FROM labelled
GROUP BY CUBE (season, shotType, location)
HAVING attempts > 0"""

REBOUND_CONVERSION = f"""
WITH attempts AS (SELECT DISTINCT * FROM shots WHERE time IS NOT NULL AND {_IS_SHOT_ATTEMPT}),
marked AS (
    SELECT season, if(team = 'HOME', homeTeamCode, awayTeamCode) AS teamCode, event = 'GOAL' AS goal,
           coalesce(
               lag(event) OVER play = 'SHOT' AND lag(team) OVER play = team
                   AND time::BIGINT - lag(time) OVER play <= 3,
               false
           ) AS rebound
    FROM attempts
    WINDOW play AS (PARTITION BY {GAME_KEY} ORDER BY time, shotID)
)
SELECT season, teamCode, count(*) AS attempts, count(*) FILTER (rebound) AS rebounds,
       count(*) FILTER (rebound AND goal) AS rebound_goals,
       avg(goal::INT) FILTER (rebound) AS rebound_goal_rate,
       avg(goal::INT) FILTER (NOT rebound) AS other_goal_rate
FROM marked
GROUP BY ALL"""
