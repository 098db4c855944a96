-- uses: metric_cells
SELECT metric, n_back, count(error) AS n_pairs, avg(error) AS mean_abs_error
FROM (
    SELECT metric, n_back,
           abs(value - avg(value) OVER (
               PARTITION BY season, team, metric, n_back ORDER BY week ROWS BETWEEN n_back PRECEDING AND 1 PRECEDING
           )) AS error
    FROM metric_cells, (VALUES (1), (3), (5), (8), (12)) AS lengths(n_back)
)
GROUP BY ALL
