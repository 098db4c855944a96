-- uses: metric_cells
SELECT season, metric, count(*) AS n_rows,
       count(*) FILTER (given IS NULL) AS n_null,
       count(*) FILTER (isnan(given)) AS n_nan,
       count(*) FILTER (isinf(given)) AS n_infinite,
       count(*) FILTER (given = 0) AS n_zero,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM metric_cells
GROUP BY ALL
