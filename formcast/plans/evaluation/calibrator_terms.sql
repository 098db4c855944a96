-- Each bundle's calibration curve.
SELECT bundle, coalesce(sum(weight) FILTER (term = 'p_raw'), 0) AS slope,
       coalesce(sum(weight) FILTER (term = 'intercept'), 0) AS intercept
FROM model_terms
WHERE component = 'calibrator'
GROUP BY ALL
