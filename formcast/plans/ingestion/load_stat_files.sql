-- uses: downloaded_lines, metric_slots
SELECT wholes['season'] AS season, wholes['week'] AS week, texts['team'] AS team, texts['season_type'] AS season_type,
       file_id, list_transform(metrics, lambda name: numbers[name]) AS metric_values
FROM downloaded_lines, (SELECT list(metric ORDER BY slot) AS metrics FROM metric_slots)
WHERE dataset = 'team_stats' AND season IS NOT NULL AND week IS NOT NULL
  AND team IS NOT NULL AND season_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, week, team ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
