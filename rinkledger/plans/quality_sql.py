"""DuckDB SQL equivalents of the data quality jobs."""

import string

from rinkledger.plans.inputs_sql import GAME_KEY
from rinkledger.sources.schemas import SHOTS_SCHEMA

SHOTS_VALIDATION = """
WITH verdicts AS (
    SELECT shotID, season, game_id, unnest([
        {rule: 'flag', holds: isPlayOffGame IN (0, 1)},
        {rule: 'side', holds: team IN ('HOME', 'AWAY')},
        {rule: 'event', holds: event IN ('SHOT', 'GOAL', 'MISS')},
        {rule: 'location', holds: location IN ('HOMEZONE', 'AWAYZONE', 'Neu. Zone')},
        {rule: 'time', holds: time >= 0},
        {rule: 'overlong', holds: coalesce(time <= 3900 OR isPlayOffGame <> 0, true)},
        {rule: 'period', holds: time BETWEEN 1200 * (period::BIGINT - 1) AND 1200 * period::BIGINT},
        {rule: 'score', holds: homeTeamGoals >= 0 AND awayTeamGoals >= 0},
        {rule: 'winner', holds: homeTeamWon IN (0, 1)},
        {rule: 'opponent', holds: homeTeamCode <> awayTeamCode}
    ], recursive := true)
    FROM shots
)
SELECT shotID, rule, season, game_id, count(*) AS copies FROM verdicts WHERE holds IS NOT TRUE GROUP BY ALL"""

SHOTS_DEDUPLICATE = """
WITH marked AS (SELECT *, row_number() OVER (PARTITION BY shotID) > 1 AS removed FROM shots)
SELECT season, count(*) AS rows_in, count(DISTINCT shotID) AS rows_kept,
       count(DISTINCT shotID) FILTER (removed) AS repeated_shots,
       count(*) FILTER (removed AND event = 'GOAL') AS goals_removed,
       count(DISTINCT game_id) FILTER (removed) AS games_affected
FROM marked
GROUP BY season"""

GAME_IDENTITY_CONFLICTS = f"""
SELECT {GAME_KEY}, count(*) AS n_rows,
       count(*) OVER (PARTITION BY season, game_id) AS variants,
       row_number() OVER (PARTITION BY season, game_id ORDER BY count(*) DESC, min(shotID)) = 1 AS is_main
FROM shots
GROUP BY {GAME_KEY}
QUALIFY variants > 1"""

MISSING_GOAL_AUDIT = f"""
WITH marked AS (
    SELECT DISTINCT *,
           if(event = 'GOAL' AND team = 'HOME', 1, 0)::BIGINT AS home_goal,
           if(event = 'GOAL' AND team = 'AWAY', 1, 0)::BIGINT AS away_goal
    FROM shots
)
SELECT {GAME_KEY}, sum(home_goal)::BIGINT AS homeGoals, sum(away_goal)::BIGINT AS awayGoals,
       coalesce(max(homeTeamGoals + home_goal), 0) AS implied_home,
       coalesce(max(awayTeamGoals + away_goal), 0) AS implied_away,
       greatest(implied_home - homeGoals, 0) + greatest(implied_away - awayGoals, 0) AS missing_goals
FROM marked
GROUP BY {GAME_KEY}
HAVING missing_goals > 0"""

IMPOSSIBLE_RESULT_AUDIT = f"""
WITH games AS (
    SELECT {GAME_KEY},
           count(*) FILTER (event = 'GOAL' AND team = 'HOME') AS homeGoals,
           count(*) FILTER (event = 'GOAL' AND team = 'AWAY') AS awayGoals,
           coalesce(max(coalesce(time, 0)) FILTER (event = 'GOAL'), 0) AS lastGoalTime,
           list(DISTINCT homeTeamWon) AS recorded
    FROM shots
    GROUP BY ALL
),
issues AS (
    SELECT *, 'playoff_draw' AS issue FROM games WHERE isPlayOffGame = 1 AND homeGoals = awayGoals
    UNION ALL
    SELECT *, 'level_after_extra_goal' FROM games WHERE lastGoalTime > 3600 AND homeGoals = awayGoals
    UNION ALL
    SELECT *, 'extra_time_margin' FROM games WHERE lastGoalTime > 3600 AND abs(homeGoals - awayGoals) > 1
    UNION ALL
    SELECT *, 'winner_mismatch' FROM games
    WHERE homeGoals <> awayGoals AND list_contains(recorded, (homeGoals < awayGoals)::INT)
)
SELECT {GAME_KEY}, issue, homeGoals, awayGoals, lastGoalTime FROM issues"""

FEED_LATENCY_PROFILE = """
WITH delays AS (
    SELECT timezone('UTC', received_at)::DATE AS day, (epoch_us(received_at) - epoch_us(shot_at)) / 1e6 AS delay,
           CASE WHEN delay < 0 THEN 'early' WHEN delay <= 60 THEN 'prompt' WHEN delay <= 600 THEN 'delayed'
                WHEN delay > 600 THEN 'late' ELSE 'untimed' END AS class
    FROM shot_feed
)
SELECT day, count(*) AS messages,
       count(*) FILTER (class = 'untimed') AS untimed, count(*) FILTER (class = 'early') AS early,
       count(*) FILTER (class = 'prompt') AS prompt, count(*) FILTER (class = 'delayed') AS delayed,
       count(*) FILTER (class = 'late') AS late, max(delay) AS longest_delay_seconds
FROM delays
GROUP BY day"""

SHOTS_PROFILE = " UNION ALL ".join(f"""
SELECT season, '{column}' AS column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_nulls, count(value) AS n_distinct,
       min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value,
       (first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL))::VARCHAR AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT season, {column} AS value, count(*) AS n FROM shots GROUP BY ALL)
GROUP BY season""" for column in SHOTS_SCHEMA if column != "season")


def _build_mode_query(value_expr: str, condition: str) -> str:
    return f"""(
    SELECT season, game_id, first(value ORDER BY votes DESC, lowest) AS value
    FROM (SELECT season, game_id, {value_expr} AS value, count(*) AS votes, min(shotID) AS lowest
          FROM once WHERE {condition} GROUP BY ALL)
    GROUP BY ALL)"""


def _normalize_spelling_sql(column: str, *canonical_values: str) -> str:
    normalized_expr = f"translate(trim({column}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    when_clauses = " ".join(
        f"WHEN '{value.upper()}' THEN '{value}'" for value in canonical_values
    )
    return f"CASE {normalized_expr} {when_clauses} END AS {column}"


SHOTS_REPAIR = f"""
WITH once AS (SELECT DISTINCT {", ".join(SHOTS_SCHEMA)} FROM shots),
clock AS (SELECT season, game_id, shotID, time FROM once WHERE time >= 0),
mended AS (
    SELECT once.* REPLACE (
        teams.value[1] AS homeTeamCode, teams.value[2] AS awayTeamCode, flag.value AS isPlayOffGame,
        winner.value AS homeTeamWon, clock.time AS time,
        CASE WHEN period >= 1 THEN period WHEN clock.time >= 0 THEN greatest(ceil(clock.time / 1200), 1)::INT END
            AS period,
        {_normalize_spelling_sql("team", "HOME", "AWAY")},
        {_normalize_spelling_sql("event", "SHOT", "GOAL", "MISS")},
        {_normalize_spelling_sql("location", "HOMEZONE", "AWAYZONE", "Neu. Zone")})
    FROM once
    ASOF LEFT JOIN clock USING (season, game_id, shotID)
    LEFT JOIN {_build_mode_query("[homeTeamCode, awayTeamCode]", "true")} AS teams USING (season, game_id)
    LEFT JOIN {_build_mode_query("isPlayOffGame", "isPlayOffGame IN (0, 1)")} AS flag USING (season, game_id)
    LEFT JOIN {_build_mode_query("homeTeamWon", "homeTeamWon IN (0, 1)")} AS winner USING (season, game_id)
)
SELECT mended.*, mended IS DISTINCT FROM once AS repaired FROM mended JOIN once USING (shotID)"""
