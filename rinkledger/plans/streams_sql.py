"""DuckDB reference queries for the final results of the streaming jobs, computed over the complete input."""

from rinkledger.plans import games_sql
from rinkledger.plans.inputs_sql import (
    CORRECTED_SHOTS_CTES,
    PERIOD_SALES_CTE,
    SHOT_COLUMNS,
    build_league_ctes,
)

STREAM_GAME_RESULTS = games_sql.GAME_RESULTS

STREAM_PUBLISHER_TOTALS = f"""
WITH {PERIOD_SALES_CTE}
SELECT Publisher, Year, count(*) AS records,
       round(sum(eu), 2)::DOUBLE AS EU_Total, round(sum(worldwide), 2)::DOUBLE AS Global_Total
FROM sales
GROUP BY ALL"""

STREAM_CORRECTIONS_UPSERT = f"""
WITH {CORRECTED_SHOTS_CTES}
SELECT season, game_id, count(*) AS n_shots, count(*) FILTER (event = 'GOAL') AS n_goals,
       count(correction_id) AS corrected_shots, max(time) AS last_time
FROM corrected
GROUP BY ALL"""

STREAM_FEED_INGEST = f"""
SELECT DISTINCT shot_at, {SHOT_COLUMNS}
FROM shot_feed
WHERE team IN ('HOME', 'AWAY') AND event IN ('SHOT', 'MISS', 'GOAL')"""

STREAM_LIVE_STANDINGS = f"""
WITH latest AS (SELECT DISTINCT ON (shotID) * FROM shot_feed ORDER BY received_at DESC, msg_id DESC),
{build_league_ctes("latest")}
SELECT * FROM standings"""

STREAM_SHOT_RATE_WINDOWS = """
WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, shot_at) AS slot, received_at > shot_at + INTERVAL 10 MINUTE AS late
    FROM shot_feed
    WHERE shot_at IS NOT NULL
),
windowed AS (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM slotted)
SELECT season, game_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT shotID) FILTER (NOT late) AS n_shots,
       count(DISTINCT shotID) FILTER (NOT late AND event = 'GOAL') AS n_goals,
       count(*) FILTER (late) AS late_messages
FROM windowed
GROUP BY ALL"""

STREAM_PLAY_SESSIONS = """
WITH marked AS (
    SELECT *, shot_at > lag(shot_at) OVER (PARTITION BY season, game_id ORDER BY shot_at) + INTERVAL 10 MINUTE AS opens
    FROM shot_feed
    WHERE shot_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY season, game_id ORDER BY shot_at) AS spell FROM marked
)
SELECT season, game_id, min(shot_at) AS first_shot_at, max(shot_at) AS last_shot_at,
       count(*) AS messages, count(*) FILTER (event = 'GOAL') AS goal_messages
FROM numbered
GROUP BY season, game_id, spell"""

STREAM_QUICK_REPLIES = """
WITH goals AS (SELECT *, epoch_us(shot_at) AS micros FROM shot_feed WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY'))
SELECT season, game_id, goal.shotID AS goal_shot_id, reply.shotID AS reply_shot_id,
       min(reply.micros - goal.micros) // 1000000 AS gap_seconds
FROM goals goal JOIN goals reply USING (season, game_id)
WHERE goal.team <> reply.team AND goal.shotID <> reply.shotID
  AND reply.micros > goal.micros AND reply.micros <= goal.micros + 300000000
GROUP BY ALL"""
