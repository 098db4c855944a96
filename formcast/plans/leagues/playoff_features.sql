-- uses: league_standings
WITH games AS (
    SELECT DISTINCT * FROM schedules WHERE game_type IN ('QF', 'SF', 'FINAL')
), played AS (
    SELECT * FROM games WHERE isfinite(home_score) AND isfinite(away_score)
)
SELECT g.season, g.week, g.home_team, g.away_team, g.game_type, h.league_rank AS home_rank, a.league_rank AS away_rank,
       (SELECT count(*) FROM played AS p
        WHERE p.season < g.season AND g.home_team IN (p.home_team, p.away_team)) AS home_experience,
       (SELECT count(*) FROM played AS p
        WHERE p.season < g.season AND g.away_team IN (p.home_team, p.away_team)) AS away_experience
FROM games AS g
LEFT JOIN league_standings AS h ON h.league = g.league AND h.season = g.season AND h.team = g.home_team
LEFT JOIN league_standings AS a ON a.league = g.league AND a.season = g.season AND a.team = g.away_team
