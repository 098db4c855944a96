-- Each team's zero-filled form going into its last regular-season game of every season.
-- uses: metric_cells, form_frames
SELECT season, week, team, league, metric, prefix, prefix || '_' || metric AS name, 3 * slot + place AS slot,
       coalesce(avg(value) OVER (games ORDER BY week ROWS BETWEEN n_back PRECEDING AND 1 PRECEDING), 0) AS mean
FROM metric_cells, form_frames
WHERE season_type = 'REG'
WINDOW games AS (PARTITION BY season, team, metric, prefix)
QUALIFY week = max(week) OVER games
