-- uses: live_game_scores
SELECT season, week, count(*) AS n_games, count(*) FILTER ((p_home >= 0.5) = (home_win = 1)) AS n_correct,
       avg(-ln(abs(1 - home_win - least(greatest(p_home, 1e-15), 1 - 1e-15)))) AS log_loss,
       avg((p_home - home_win) ** 2) AS brier
FROM live_game_scores
GROUP BY ALL
