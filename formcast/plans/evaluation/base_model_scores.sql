-- Every training game scored by every base model of every bundle.
-- uses: labelled_games, game_feature_values
SELECT g.season, g.week, g.home_team, g.away_team, g.home_win, t.bundle, t.component,
       1 / (1 + exp(-sum(t.weight * if(t.term = 'intercept', 1, coalesce(v.value, 0))))) AS prob
FROM labelled_games AS g
JOIN model_terms AS t ON t.component <> 'calibrator'
LEFT JOIN game_feature_values AS v
    ON v.season = g.season AND v.week = g.week AND v.home_team = g.home_team AND v.away_team = g.away_team
   AND v.feature = t.term
GROUP BY ALL
