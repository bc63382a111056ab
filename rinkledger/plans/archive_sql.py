"""DuckDB reference queries for the first run of each archive job, written as full rebuilds."""

from rinkledger.plans.inputs_sql import (
    CORRECTED_SHOTS_CTES,
    GAME_KEY,
    SHOT_COLUMNS,
    build_games_query,
    build_league_ctes,
)
from rinkledger.plans.league_sql import (
    BEST_PLAYOFF_TEAMS,
    ROW_COUNTS,
    WORST_REGULAR_TEAMS,
)

SHOTS_LOAD = """
SELECT season, event, count(*) AS n_rows, count(DISTINCT shotID) AS n_shots, count(DISTINCT game_id) AS n_game_ids
FROM shots
GROUP BY ALL"""

LEAGUE_TABLES_BUILD = f"""
SELECT * FROM ({ROW_COUNTS})
UNION ALL SELECT 'best_playoff_teams', count(*) FROM ({BEST_PLAYOFF_TEAMS})
UNION ALL SELECT 'worst_regular_teams', count(*) FROM ({WORST_REGULAR_TEAMS})"""

GAMES_INCREMENTAL_REFRESH = f"""
WITH {CORRECTED_SHOTS_CTES},
archived AS (SELECT DISTINCT * FROM shots),
earlier AS (SELECT *, struct_pack({GAME_KEY}) AS game FROM ({build_games_query("archived")})),
later AS (SELECT *, struct_pack({GAME_KEY}) AS game FROM ({build_games_query("corrected")}))
SELECT unnest(coalesce(earlier.game, later.game)),
       CASE WHEN earlier.game IS NULL THEN 'added' WHEN later.game IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.homeGoals AS old_homeGoals, earlier.awayGoals AS old_awayGoals,
       earlier.lastGoalTime AS old_lastGoalTime,
       later.homeGoals AS new_homeGoals, later.awayGoals AS new_awayGoals,
       later.lastGoalTime AS new_lastGoalTime
FROM earlier FULL JOIN later ON earlier.game IS NOT DISTINCT FROM later.game
WHERE old_homeGoals IS DISTINCT FROM new_homeGoals
   OR old_awayGoals IS DISTINCT FROM new_awayGoals
   OR old_lastGoalTime IS DISTINCT FROM new_lastGoalTime"""

SHOT_CORRECTIONS_MERGE = f"WITH {CORRECTED_SHOTS_CTES} SELECT * FROM corrected"

STANDINGS_SEASON_RELOAD = f"""
WITH {CORRECTED_SHOTS_CTES},
mixed AS (
    SELECT {SHOT_COLUMNS} FROM shots WHERE season <> 2022
    UNION ALL
    SELECT {SHOT_COLUMNS} FROM corrected WHERE season = 2022
),
{build_league_ctes("mixed")}
SELECT * FROM standings"""

LIVE_SEASON_ARCHIVE = f"""
WITH final AS (
    SELECT {SHOT_COLUMNS}, msg_id FROM shot_feed
    QUALIFY row_number() OVER (PARTITION BY shotID ORDER BY received_at DESC, msg_id DESC) = 1
),
decided AS (
    SELECT *, count(*) FILTER (event = 'GOAL' AND team = 'HOME') OVER game
            - count(*) FILTER (event = 'GOAL' AND team = 'AWAY') OVER game AS margin
    FROM final
    WINDOW game AS (PARTITION BY {GAME_KEY})
)
SELECT DISTINCT {SHOT_COLUMNS}, NULL::BIGINT AS msg_id FROM shots
UNION ALL
SELECT * EXCLUDE (margin) REPLACE (coalesce(homeTeamWon, (nullif(margin, 0) > 0)::INT) AS homeTeamWon)
FROM decided
WHERE shotID NOT IN (SELECT shotID FROM shots)"""

# Recompute each game's score at every timestamp at which one of its shots was upserted or deleted.
GAME_RESULT_HISTORY = f"""
WITH entries AS (
    SELECT DISTINCT shotID, '-infinity'::TIMESTAMPTZ AS since, 0 AS correction_id, 'UPSERT' AS op,
           struct_pack({GAME_KEY}) AS game, team, event
    FROM shots
    UNION ALL
    SELECT DISTINCT shotID, issued_at, correction_id, op, struct_pack({GAME_KEY}), team, event
    FROM shot_corrections WHERE op IN ('UPSERT', 'DELETE')
),
lives AS (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY shotID ORDER BY since, correction_id) AS until
    FROM entries
    QUALIFY op = 'UPSERT'
),
instants AS (SELECT DISTINCT game, unnest([since, until]) AS instant FROM lives),
states AS (
    SELECT instants.game, instant,
           CASE WHEN count(shotID) > 0 THEN [
               count(*) FILTER (event = 'GOAL' AND team = 'HOME'), count(*) FILTER (event = 'GOAL' AND team = 'AWAY')
           ] END AS score
    FROM instants
    LEFT JOIN lives ON lives.game IS NOT DISTINCT FROM instants.game AND since <= instant AND instant < until
    GROUP BY ALL
),
turns AS (SELECT * FROM states QUALIFY score IS DISTINCT FROM lag(score) OVER (PARTITION BY game ORDER BY instant)),
spans AS (SELECT *, lead(instant) OVER (PARTITION BY game ORDER BY instant) AS until FROM turns)
SELECT unnest(game), row_number() OVER (PARTITION BY game ORDER BY instant)::INT AS version,
       nullif(instant, '-infinity') AS valid_from, nullif(until, 'infinity') AS valid_to,
       score[1] AS homeGoals, score[2] AS awayGoals
FROM spans
WHERE score IS NOT NULL"""
