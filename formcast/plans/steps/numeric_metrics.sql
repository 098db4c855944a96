-- uses: metric_cells
SELECT season, week, team, list(value ORDER BY slot) AS metric_values FROM metric_cells GROUP BY ALL
