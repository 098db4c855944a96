-- The base models' terms of the bundle in use, each with the bundle's calibration curve.
-- uses: calibrator_terms
SELECT component, term, weight, slope, intercept
FROM model_terms
JOIN calibrator_terms USING (bundle)
WHERE bundle = 'live' AND component <> 'calibrator'
