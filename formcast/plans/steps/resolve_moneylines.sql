-- uses: priced_games
SELECT season, week, home_team, away_team, home_odds AS home_moneyline, away_odds AS away_moneyline FROM priced_games
