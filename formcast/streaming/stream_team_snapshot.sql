-- uses: snapshot_means
SELECT team, metric, week, max(mean) FILTER (prefix = 'w3') AS w3, max(mean) FILTER (prefix = 'w8') AS w8,
       max(mean) FILTER (prefix = 's') AS season_mean
FROM snapshot_means
WHERE season = 2025
GROUP BY ALL
