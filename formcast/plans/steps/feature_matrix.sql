-- uses: split_feature_values
SELECT season, week, home_team, away_team, home_win, list(value ORDER BY slot) AS features
FROM split_feature_values
GROUP BY ALL
