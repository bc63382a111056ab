"""Common table expressions (CTEs) shared by the jobs' SQL queries."""

GAME_KEY = "season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame"
MATCHUP_KEY = "season, game_id, homeTeamCode, awayTeamCode"
SHOT_COLUMNS = """shotID, homeTeamCode, awayTeamCode, season, isPlayOffGame, game_id, time, period,
    team, location, event, homeTeamGoals, awayTeamGoals, homeTeamWon, shotType"""


def build_games_query(shots_table: str) -> str:
    """Build a query that aggregates `shots_table` by game; `goalTime` is null for games without goals."""
    return f"""
    SELECT {GAME_KEY},
           count(*) FILTER (event = 'GOAL' AND team = 'HOME') AS homeGoals,
           count(*) FILTER (event = 'GOAL' AND team = 'AWAY') AS awayGoals,
           max(coalesce(time, 0)) FILTER (event = 'GOAL') AS goalTime,
           coalesce(goalTime, 0) AS lastGoalTime
    FROM {shots_table}
    GROUP BY {GAME_KEY}"""


def build_league_ctes(shots_table: str) -> str:
    """Build the `games`, `sides`, `regular` (regular-season sides) and `standings` CTEs from `shots_table`."""
    return f"""
games AS ({build_games_query(shots_table)}),
sides AS (
    SELECT *,
           CASE WHEN lastGoalTime <= 3600 THEN [0, 1, 3] ELSE [1, 0, 2] END AS ladder,
           ladder[2 + sign(goalsFor - goalsAgainst)] AS points
    FROM (
        SELECT *, 'HOME' AS side, homeTeamCode AS teamCode, awayTeamCode AS opponent,
               homeGoals AS goalsFor, awayGoals AS goalsAgainst
        FROM games
        UNION ALL
        SELECT *, 'AWAY', awayTeamCode, homeTeamCode, awayGoals, homeGoals FROM games
    )
),
regular AS (SELECT * FROM sides WHERE isPlayOffGame = 0),
standings AS (
    SELECT season, teamCode, count(*) AS games,
           count(*) FILTER (points >= 2) AS wins,
           count(*) FILTER (points < 2) AS losses,
           sum(goalsFor)::BIGINT AS goalsScored,
           sum(goalsAgainst)::BIGINT AS goalsConceded,
           sum(points)::BIGINT AS points
    FROM regular
    GROUP BY season, teamCode
)"""


LEAGUE_CTES = build_league_ctes("shots")

CORRECTED_SHOTS_CTES = f"""
decisions AS (
    SELECT * FROM shot_corrections
    WHERE op IN ('UPSERT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY shotID ORDER BY issued_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT DISTINCT {SHOT_COLUMNS}, NULL::BIGINT AS correction_id
    FROM shots
    WHERE shotID NOT IN (SELECT shotID FROM decisions)
    UNION ALL
    SELECT {SHOT_COLUMNS}, correction_id FROM decisions WHERE op = 'UPSERT'
)"""

PERIOD_SALES_CTE = """
sales AS (
    SELECT Publisher, Year,
           TRY_CAST(EU_Sales AS DECIMAL(38, 6)) AS eu,
           TRY_CAST(Global_Sales AS DECIMAL(38, 6)) AS worldwide
    FROM game_sales
    WHERE Year BETWEEN 2000 AND 2009
)"""
