-- uses: base_model_scores
SELECT season, week, home_team, away_team, component AS model, prob,
       avg(prob) OVER (PARTITION BY season, week, home_team, away_team) AS p_raw
FROM base_model_scores
WHERE bundle = 'live'
