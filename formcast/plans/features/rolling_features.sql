-- uses: lagged_means
SELECT season, week, team, list(mean ORDER BY slot) AS form_means
FROM lagged_means
GROUP BY ALL
