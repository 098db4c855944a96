-- uses: score_matchups
WITH known AS (
    SELECT DISTINCT team FROM team_stats WHERE season = 2025 AND season_type = 'REG'
)
SELECT DISTINCT matchup_id, requested_at,
       CASE WHEN h.team IS NULL AND a.team IS NULL THEN 'unknown_both'
            WHEN h.team IS NULL THEN 'unknown_home'
            WHEN a.team IS NULL THEN 'unknown_away'
            ELSE 'scored' END AS status,
       p_home
FROM matchups AS m
LEFT JOIN known AS h ON h.team = m.home_team
LEFT JOIN known AS a ON a.team = m.away_team
LEFT JOIN score_matchups USING (matchup_id)
