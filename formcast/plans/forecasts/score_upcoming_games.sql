-- uses: priced_games, current_form, live_terms
WITH form AS (
    SELECT team, unnest(['w3_', 'w8_', 's_']) || metric || '_diff' AS term, unnest([w3, w8, season_mean]) AS mean
    FROM current_form
), sums AS (
    SELECT season, week, home_team, away_team, game_type, component, slope, intercept,
           sum(weight * coalesce(CASE t.term
               WHEN 'intercept' THEN 1
               WHEN 'rest_diff' THEN home_rest::DOUBLE - away_rest
               WHEN 'div_game' THEN div_game
               WHEN 'home_field' THEN if(game_type = 'FINAL', 0, 1)
               WHEN 'spread_line_home' THEN spread_line_home
               WHEN 'market_prob_diff' THEN market_prob_diff
               ELSE h.mean - a.mean END, 0)) AS z
    FROM priced_games
    JOIN live_terms AS t ON true
    LEFT JOIN form AS h ON h.team = home_team AND h.term = t.term
    LEFT JOIN form AS a ON a.team = away_team AND a.term = t.term
    WHERE season = 2025 AND coalesce(isnan(home_score), true) AND coalesce(isnan(away_score), true)
      AND home_team IN (SELECT team FROM current_form) AND away_team IN (SELECT team FROM current_form)
    GROUP BY ALL
)
SELECT season, week, home_team, away_team, game_type,
       1 / (1 + exp(-(slope * avg(1 / (1 + exp(-z))) + intercept))) AS p_home,
       if(p_home >= 0.5, home_team, away_team) AS pick
FROM sums
GROUP BY season, week, home_team, away_team, game_type, slope, intercept
