-- uses: priced_games
SELECT season, week, home_team, away_team,
       spread_line_home, market_home_prob, market_away_prob, market_prob_diff, fair_home_prob
FROM priced_games
