-- One row per team-week and form mean.
-- uses: metric_cells, form_frames
SELECT season, week, team, league, prefix || '_' || metric AS name, 3 * slot + place AS slot,
       avg(value) OVER (
           PARTITION BY season, team, metric, prefix ORDER BY week ROWS BETWEEN n_back PRECEDING AND 1 PRECEDING
       ) AS mean
FROM metric_cells, form_frames
