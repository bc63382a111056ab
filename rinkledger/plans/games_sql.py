"""DuckDB reference queries for the game jobs."""

from rinkledger.plans.inputs_sql import MATCHUP_KEY, GAME_KEY, LEAGUE_CTES

GAME_RESULTS = f"WITH {LEAGUE_CTES} SELECT {GAME_KEY}, homeGoals, awayGoals, lastGoalTime FROM games"

GAME_LOOKUP = f"{GAME_RESULTS} WHERE game_id = 20425"

GAMES_PREVIEW = f"{GAME_RESULTS} ORDER BY {GAME_KEY} NULLS LAST LIMIT 20"

TEAM_GAMES = f"WITH {LEAGUE_CTES} SELECT {GAME_KEY}, side, teamCode, goalsFor, goalsAgainst, lastGoalTime FROM sides"

GAME_POINTS = f"""
WITH {LEAGUE_CTES}
SELECT {MATCHUP_KEY}, homeGoals, awayGoals, lastGoalTime,
       max(teamCode) FILTER (goalsFor > goalsAgainst) AS teamCode,
       max(points) FILTER (side = 'HOME') AS home_points,
       max(points) FILTER (side = 'AWAY') AS away_points
FROM regular
GROUP BY ALL"""

GAME_WINNERS = (
    f"SELECT {MATCHUP_KEY}, homeGoals, awayGoals, teamCode FROM ({GAME_POINTS})"
)

NON_REGULATION_GAMES = f"""
SELECT * EXCLUDE (teamCode)
FROM ({GAME_POINTS})
WHERE season = 2021 AND 'HVK' IN (homeTeamCode, awayTeamCode) AND 3 NOT IN (home_points, away_points)"""

PERIOD_LINE_SCORES = f"""
WITH viewed AS (SELECT *, coalesce(time, 0) AS clock, unnest(['HOME', 'AWAY']) AS side FROM shots),
marked AS (SELECT *, event = 'GOAL' AND team = side AS scored FROM viewed)
SELECT {GAME_KEY}, side,
       count(*) FILTER (scored AND clock <= 1200) AS period_1,
       count(*) FILTER (scored AND clock > 1200 AND clock <= 2400) AS period_2,
       count(*) FILTER (scored AND clock > 2400 AND clock <= 3600) AS period_3,
       count(*) FILTER (scored AND clock > 3600) AS extra_time,
       count(*) FILTER (scored) AS goals
FROM marked
GROUP BY ALL"""

GAME_LEAD_FLOW = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY {GAME_KEY}) AS game FROM shots),
goals AS (
    SELECT game, team, row_number() OVER (PARTITION BY game ORDER BY coalesce(time, 0), shotID) AS n
    FROM numbered
    WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY')
),
scores AS (SELECT *, sum(if(team = 'HOME', 1, -1)) OVER (PARTITION BY game ORDER BY n) AS gap FROM goals),
turns AS (
    SELECT *, lag(nullif(sign(gap), 0) IGNORE NULLS) OVER (PARTITION BY game ORDER BY n) AS last_leader
    FROM scores
),
flows AS (
    SELECT game, arg_min(team, n) AS first_scorer, max(gap) AS highest, min(gap) AS lowest,
           count(*) FILTER (sign(gap) = -last_leader) AS turned, arg_max(gap, n) AS final_gap
    FROM turns
    GROUP BY game
)
SELECT {GAME_KEY}, first_scorer,
       greatest(highest, 0)::BIGINT AS largest_home_lead,
       greatest(-lowest, 0)::BIGINT AS largest_away_lead,
       coalesce(turned, 0) AS lead_changes,
       CASE sign(final_gap) WHEN 1 THEN largest_away_lead WHEN -1 THEN largest_home_lead END AS comeback_deficit
FROM (SELECT DISTINCT {GAME_KEY}, game FROM numbered) LEFT JOIN flows USING (game)"""
