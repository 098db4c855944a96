-- The completed regular-season games with their label and their own features.
-- uses: priced_games
SELECT * REPLACE (coalesce(div_game, 0) AS div_game),
       (home_score > away_score)::INTEGER AS home_win,
       coalesce(home_rest::DOUBLE - away_rest, 0) AS rest_diff,
       1 AS home_field
FROM priced_games
WHERE game_type = 'REG' AND NOT isnan(home_score) AND NOT isnan(away_score)
