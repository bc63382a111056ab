"""DuckDB SQL equivalent of `schedule_components`, the only rating job that SQL can reproduce exactly."""

SCHEDULE_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT season, homeTeamCode AS teamCode, awayTeamCode AS opponent FROM shots
    UNION
    SELECT season, awayTeamCode, homeTeamCode FROM shots
),
reachable AS (
    SELECT season, teamCode, teamCode AS reached FROM links
    UNION
    SELECT reachable.season, reachable.teamCode, links.opponent
    FROM reachable JOIN links ON links.season = reachable.season AND links.teamCode = reachable.reached
),
components AS (
    SELECT season, teamCode, min(reached) AS component, count(DISTINCT reached) AS component_teams
    FROM reachable
    GROUP BY ALL
),
degrees AS (SELECT season, teamCode, count(*) FILTER (opponent <> teamCode) AS opponents FROM links GROUP BY ALL)
SELECT * FROM components JOIN degrees USING (season, teamCode)"""
