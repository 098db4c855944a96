-- uses: game_scores, validate_model_bundles
SELECT bundle, season, stage, count(*) AS n_games,
       avg(-ln(abs(1 - home_win - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
       avg((p - home_win) ** 2) AS brier
FROM (SELECT *, unnest(['raw', 'calibrated']) AS stage, unnest([p_raw, p_home]) AS p FROM game_scores)
WHERE bundle IN (SELECT bundle FROM validate_model_bundles WHERE loadable)
GROUP BY ALL
