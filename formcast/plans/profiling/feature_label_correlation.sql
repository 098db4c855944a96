-- uses: split_feature_values
SELECT feature, count(*) FILTER (value <> 0) AS n_nonzero,
       CASE WHEN min(value) < max(value) AND min(home_win) < max(home_win) THEN corr(value, home_win) END AS correlation
FROM split_feature_values
WHERE split = 'train'
GROUP BY ALL
