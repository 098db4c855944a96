-- uses: split_feature_values
SELECT feature, slot::INTEGER AS slot, count(*) AS n_train,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale,
       min(value) = max(value) AS is_constant
FROM split_feature_values
WHERE split = 'train'
GROUP BY feature, slot
