-- uses: corrected_cells
SELECT season, week, team, season_type, count(correction_id) AS n_corrected, list(value ORDER BY slot) AS metric_values
FROM corrected_cells
GROUP BY ALL
