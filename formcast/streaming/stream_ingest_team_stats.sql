SELECT season, week, count(*) AS n_rows, sum(yards)::BIGINT AS total_yards, max(published_at) AS last_published_at
FROM (SELECT DISTINCT season, week, team, yards, published_at FROM team_stats)
WHERE season BETWEEN 2022 AND 2025
GROUP BY ALL
