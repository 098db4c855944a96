-- One row per training game and model feature.
-- uses: labelled_games, form_differences, metric_slots
SELECT season, week, home_team, away_team, feature, slot, value FROM form_differences
UNION ALL
SELECT season, week, home_team, away_team,
       unnest(['rest_diff', 'div_game', 'home_field', 'spread_line_home', 'market_prob_diff']),
       unnest(range(5)) + (SELECT 3 * count(*) FROM metric_slots),
       unnest([rest_diff, div_game, home_field, spread_line_home, market_prob_diff])
FROM labelled_games
