-- uses: metric_cells
SELECT season, week, team, if(is_new, 'inserted', 'updated') AS change_kind,
       CASE WHEN NOT is_new THEN avg(value) FILTER (NOT is_new) OVER earlier END AS old_s_yards,
       avg(value) OVER (games ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS w3_yards,
       avg(value) OVER (games ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS w8_yards,
       avg(value) OVER earlier AS s_yards
FROM (SELECT *, published_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AS is_new FROM metric_cells WHERE metric = 'yards')
WINDOW games AS (PARTITION BY season, team ORDER BY week),
       earlier AS (PARTITION BY season, team ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY bool_or(is_new) OVER games
