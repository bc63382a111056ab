"""DuckDB SQL equivalents of the league jobs."""

from rinkledger.plans.inputs_sql import GAME_KEY, LEAGUE_CTES

_GAME_ORDER_WINDOW = (
    "PARTITION BY season, teamCode ORDER BY game_id, homeTeamCode, awayTeamCode, side"
)

REGULAR_SEASON_STANDINGS = f"WITH {LEAGUE_CTES} SELECT * FROM standings"

TEAM_SEASON_TOTALS = f"""
WITH {LEAGUE_CTES}
SELECT season, teamCode, games AS gamesPlayed, goalsScored, goalsConceded, points FROM standings"""

TEAM_WINS = f"""
WITH {LEAGUE_CTES}
SELECT season, teamCode, count(*) AS gamesWon FROM regular WHERE goalsFor > goalsAgainst GROUP BY ALL"""

TEAM_LOSSES = f"WITH {LEAGUE_CTES} SELECT season, teamCode, games - wins AS totalLosses FROM standings"

WORST_REGULAR_TEAMS = f"{REGULAR_SEASON_STANDINGS} QUALIFY points = min(points) OVER (PARTITION BY season)"

WORST_REGULAR_TEAM_IN_SEASON = (
    f"FROM ({WORST_REGULAR_TEAMS}) WHERE season = 2022 ORDER BY teamCode LIMIT 1"
)

PLAYOFF_RECORDS = f"""
WITH {LEAGUE_CTES}
SELECT season, teamCode, count(*) AS games,
       count(*) FILTER (goalsFor > goalsAgainst) AS wins,
       count(*) FILTER (goalsFor < goalsAgainst) AS losses
FROM sides
WHERE isPlayOffGame = 1
GROUP BY ALL"""

BEST_PLAYOFF_TEAMS = f"SELECT DISTINCT ON (season) * FROM ({PLAYOFF_RECORDS}) ORDER BY wins DESC, teamCode"

BEST_PLAYOFF_TEAM_IN_SEASON = f"FROM ({BEST_PLAYOFF_TEAMS}) WHERE season = 2022"

SEASON_REPORT = f"""
SELECT 'best_playoff' AS title, * FROM ({BEST_PLAYOFF_TEAM_IN_SEASON})
UNION ALL BY NAME
SELECT 'worst_regular' AS title, * FROM ({WORST_REGULAR_TEAM_IN_SEASON})"""

ROW_COUNTS = f"""
WITH {LEAGUE_CTES}
SELECT 'shots' AS relation, count(*) AS n_rows FROM shots
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'playoff_records', count(DISTINCT (season, teamCode)) FROM sides WHERE isPlayOffGame = 1
UNION ALL SELECT 'standings', count(*) FROM standings"""

LEAGUE_TABLE_RANKED = f"""
WITH {LEAGUE_CTES}
SELECT season, teamCode,
       (rank() OVER (
           PARTITION BY season ORDER BY points DESC, wins DESC, goalsScored - goalsConceded DESC, goalsScored DESC
       ))::INT AS position,
       points, wins, goalsScored - goalsConceded AS goal_difference, goalsScored,
       max(points) OVER (PARTITION BY season) - points AS points_behind
FROM standings"""

POINTS_SYSTEM_COMPARISON = f"""
WITH {LEAGUE_CTES},
totals AS (
    SELECT season, teamCode, sum(points)::BIGINT AS points, sum(least(points, 2))::BIGINT AS alt_points
    FROM regular
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY season ORDER BY points DESC))::INT AS position,
           (rank() OVER (PARTITION BY season ORDER BY alt_points DESC))::INT AS alt_position
    FROM totals
)
SELECT *, position - alt_position AS places_gained FROM ranked"""

HOME_AWAY_SPLITS = f"""
WITH {LEAGUE_CTES}
SELECT season, teamCode,
       count(*) FILTER (side = 'HOME') AS home_games,
       count(*) FILTER (side = 'HOME' AND points >= 2) AS home_wins,
       coalesce(sum(points) FILTER (side = 'HOME'), 0)::BIGINT AS home_points,
       count(*) FILTER (side = 'AWAY') AS away_games,
       count(*) FILTER (side = 'AWAY' AND points >= 2) AS away_wins,
       coalesce(sum(points) FILTER (side = 'AWAY'), 0)::BIGINT AS away_points,
       avg(points) FILTER (side = 'HOME') - avg(points) FILTER (side = 'AWAY') AS home_edge
FROM regular
GROUP BY ALL"""

SEASON_OVER_SEASON = f"""
WITH {LEAGUE_CTES}
SELECT later.season, later.teamCode, later.games,
       later.points / later.games AS points_per_game,
       earlier.points / earlier.games AS previous_points_per_game,
       points_per_game - previous_points_per_game AS change
FROM standings later
LEFT JOIN standings earlier ON earlier.teamCode = later.teamCode AND earlier.season = later.season::BIGINT - 1"""

SEASON_SCORING_TRENDS = f"""
WITH {LEAGUE_CTES}
SELECT season, isPlayOffGame, count(*) AS games,
       count(*) FILTER (homeGoals = 0 AND awayGoals = 0) AS goalless_games,
       avg(homeGoals + awayGoals) AS goals_per_game,
       avg((homeGoals > awayGoals)::INT) AS home_win_share,
       avg((homeGoals = awayGoals)::INT) AS level_share,
       avg((homeGoals <> awayGoals AND lastGoalTime > 3600)::INT) AS extra_time_share
FROM games
WHERE isPlayOffGame IN (0, 1)
GROUP BY ALL"""

SHOOTOUT_RECORDS = f"""
WITH {LEAGUE_CTES},
verdicts AS (
    SELECT {GAME_KEY}, if(any_value(homeTeamWon) = 1, 'HOME', 'AWAY') AS winner
    FROM shots
    WHERE homeTeamWon IN (0, 1)
    GROUP BY {GAME_KEY}
    HAVING count(DISTINCT homeTeamWon) = 1
)
SELECT season, teamCode, count(*) AS shootouts,
       count(*) FILTER (side = winner) AS wins, count(*) FILTER (side <> winner) AS losses
FROM regular LEFT JOIN verdicts USING ({GAME_KEY})
WHERE goalsFor = goalsAgainst AND points = 1
GROUP BY ALL"""

STANDINGS_PROGRESSION = f"""
WITH {LEAGUE_CTES}
SELECT season, teamCode, row_number() OVER ({_GAME_ORDER_WINDOW}) AS game_no, game_id, opponent, points,
       (sum(points) OVER ({_GAME_ORDER_WINDOW}))::BIGINT AS total_points,
       (sum(points) OVER ({_GAME_ORDER_WINDOW} ROWS 9 PRECEDING))::BIGINT AS last_ten_points
FROM regular"""

LONGEST_STREAKS = f"""
WITH {LEAGUE_CTES},
numbered AS (
    SELECT season, teamCode, goalsFor > goalsAgainst AS won, row_number() OVER ({_GAME_ORDER_WINDOW}) AS n
    FROM regular
),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY season, teamCode, won ORDER BY n) AS island FROM numbered),
runs AS (SELECT season, teamCode, won, island, count(*) AS size, max(n) AS ending FROM islands GROUP BY ALL)
SELECT season, teamCode,
       coalesce(max(size) FILTER (won), 0) AS longest_win_streak,
       coalesce(max(size) FILTER (NOT won), 0) AS longest_loss_streak,
       arg_max(if(won, size, -size), ending) AS final_streak
FROM runs
GROUP BY ALL"""

HEAD_TO_HEAD = f"""
WITH {LEAGUE_CTES},
meetings AS (
    SELECT season, least(homeTeamCode, awayTeamCode) AS team_a, greatest(homeTeamCode, awayTeamCode) AS team_b,
           if(team_a = homeTeamCode, homeGoals, awayGoals) AS a, homeGoals + awayGoals - a AS b
    FROM games
    WHERE isPlayOffGame IN (0, 1) AND homeTeamCode <> awayTeamCode
)
SELECT team_a, team_b, count(*) AS games,
       count(*) FILTER (a > b) AS wins_a, count(*) FILTER (a < b) AS wins_b, count(*) FILTER (a = b) AS level_games,
       sum(a)::BIGINT AS goals_a, sum(b)::BIGINT AS goals_b,
       min(season) AS first_season, max(season) AS last_season
FROM meetings
GROUP BY ALL"""

STRENGTH_OF_SCHEDULE = f"""
WITH {LEAGUE_CTES},
played AS (SELECT * FROM regular WHERE teamCode <> opponent),
rated AS (
    SELECT season, teamCode, (
        SELECT avg(theirs.points) FROM played theirs
        WHERE theirs.season = own.season AND theirs.teamCode = own.opponent AND theirs.opponent <> own.teamCode
    ) AS strength
    FROM played own
)
SELECT season, teamCode, count(*) AS games, count(strength) AS rated_games, avg(strength) AS opponent_strength
FROM rated
GROUP BY ALL"""

PLAYOFF_SERIES = f"""
WITH {LEAGUE_CTES},
series AS (
    SELECT season, teamCode AS team_a, opponent AS team_b, min(game_id) AS first_game_id, count(*) AS games,
           count(*) FILTER (goalsFor > goalsAgainst) AS wins_a,
           count(*) FILTER (goalsFor < goalsAgainst) AS wins_b
    FROM sides
    WHERE isPlayOffGame = 1 AND teamCode <> opponent
    GROUP BY ALL
),
staged AS (SELECT *, rank() OVER (PARTITION BY season, team_a ORDER BY first_game_id) AS stage FROM series)
SELECT a.season, a.team_a, a.team_b, greatest(a.stage, b.stage)::INT AS round_no,
       a.first_game_id, a.games, a.wins_a, a.wins_b,
       CASE WHEN a.wins_a > greatest(3, a.wins_b) THEN a.team_a
            WHEN a.wins_b > greatest(3, a.wins_a) THEN a.team_b END AS winner
FROM staged a JOIN staged b ON a.season = b.season AND a.team_a = b.team_b AND a.team_b = b.team_a
WHERE a.team_a < a.team_b"""

PLAYOFF_QUALIFICATION = f"""
WITH {LEAGUE_CTES},
finishes AS (SELECT *, rank() OVER (PARTITION BY season ORDER BY points DESC) AS place FROM standings),
runs AS (
    SELECT season, teamCode, count(*) AS played, count(*) FILTER (goalsFor > goalsAgainst) AS won
    FROM sides
    WHERE isPlayOffGame = 1
    GROUP BY ALL
)
SELECT season, teamCode, coalesce(games, 0) AS regular_games, coalesce(points, 0) AS points,
       place::INT AS regular_position, played IS NOT NULL AS qualified,
       coalesce(played, 0) AS playoff_games, coalesce(won, 0) AS playoff_wins
FROM finishes FULL JOIN runs USING (season, teamCode)"""
