-- uses: labelled_games
SELECT season, week, home_team, away_team, home_score, away_score, home_win,
       rest_diff, div_game, home_field, spread_line_home, market_prob_diff
FROM labelled_games
