WITH shapes AS (
    SELECT bracket_id, count(*) AS n_games, list(side ORDER BY side) AS sides
    FROM (SELECT DISTINCT * FROM brackets)
    GROUP BY ALL
), fields AS (
    SELECT bracket_id, count(team) AS n_entrants,
           coalesce(list(team ORDER BY team) FILTER (team IS NOT NULL AND known IS NULL), []) AS missing_teams
    FROM (SELECT DISTINCT bracket_id, unnest([home_team, away_team]) AS team FROM brackets)
    LEFT JOIN (SELECT DISTINCT team, true AS known FROM team_stats WHERE season = 2025 AND season_type = 'REG')
        USING (team)
    GROUP BY ALL
)
SELECT bracket_id, n_games, n_entrants, missing_teams,
       CASE WHEN sides <> [0, 1] THEN 'not_two_sides'
            WHEN n_entrants <> 4 THEN 'not_four_teams'
            WHEN len(missing_teams) > 0 THEN 'missing_team'
            ELSE 'ok' END AS status
FROM shapes
JOIN fields USING (bracket_id)
