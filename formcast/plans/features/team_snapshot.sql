-- uses: snapshot_means
SELECT team, season, week, list(mean ORDER BY slot) AS form_means
FROM snapshot_means
WHERE season = 2025
GROUP BY ALL
