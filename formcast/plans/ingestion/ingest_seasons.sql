SELECT 'schedules' AS dataset, season, week, count(*) AS n_rows, count(DISTINCT (home_team, away_team)) AS n_keys
FROM schedules
WHERE season BETWEEN 2022 AND 2025
GROUP BY ALL
UNION ALL
SELECT 'team_stats', season, week, count(*), count(DISTINCT team)
FROM team_stats
WHERE season BETWEEN 2022 AND 2025
GROUP BY ALL
