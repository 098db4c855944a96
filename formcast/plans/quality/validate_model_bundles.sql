WITH counts AS (
    SELECT bundle,
           (SELECT count(DISTINCT component) FROM model_terms AS t
            WHERE t.bundle = b.bundle AND component <> 'calibrator') AS n_models,
           (SELECT count(*) FROM bundle_features AS f WHERE f.bundle = b.bundle) AS n_features,
           (SELECT count(DISTINCT term) FROM model_terms AS t
            WHERE t.bundle = b.bundle AND component <> 'calibrator' AND term <> 'intercept'
              AND term NOT IN (SELECT feature FROM bundle_features AS f WHERE f.bundle = t.bundle)) AS n_unlisted,
           bundle IN (SELECT bundle FROM model_terms WHERE component = 'calibrator') AS has_calibrator
    FROM (SELECT bundle FROM model_terms UNION SELECT bundle FROM bundle_features) AS b
)
SELECT bundle, n_models, n_features, n_unlisted,
       concat_ws(',', if(n_models > 0, 'models', NULL), if(has_calibrator, 'calibrator', NULL),
                 if(n_features > 0, 'feature_cols', NULL)) AS found,
       n_models > 0 AND has_calibrator AND n_features > 0 AS loadable
FROM counts
