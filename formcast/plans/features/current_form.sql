-- uses: metric_cells
SELECT team, metric, max(week) AS week,
       coalesce(avg(value) FILTER (age <= 3), 0) AS w3,
       coalesce(avg(value) FILTER (age <= 8), 0) AS w8,
       coalesce(avg(value), 0) AS season_mean
FROM (
    SELECT *, row_number() OVER (PARTITION BY team, metric ORDER BY week DESC) AS age
    FROM metric_cells
    WHERE season = 2025 AND season_type = 'REG'
)
GROUP BY team, metric
