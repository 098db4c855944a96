-- uses: live_game_scores
SELECT league, season, count(*) AS n_games,
       avg((p_home - home_win) ** 2) AS model_brier,
       avg((fair_home_prob - home_win) ** 2) AS market_brier,
       avg(-ln(abs(1 - home_win - least(greatest(p_home, 1e-15), 1 - 1e-15)))) AS model_log_loss,
       avg(-ln(abs(1 - home_win - least(greatest(fair_home_prob, 1e-15), 1 - 1e-15)))) AS market_log_loss,
       count(*) FILTER ((p_home >= 0.5) <> (fair_home_prob >= 0.5)) AS n_disagree
FROM live_game_scores
WHERE fair_home_prob IS NOT NULL
GROUP BY ALL
