-- Every training game scored by every bundle that has models and a calibrator.
-- uses: base_model_scores, calibrator_terms
SELECT raw.*, 1 / (1 + exp(-(slope * p_raw + intercept))) AS p_home
FROM (SELECT * EXCLUDE (component, prob), avg(prob) AS p_raw FROM base_model_scores GROUP BY ALL) AS raw
JOIN calibrator_terms USING (bundle)
