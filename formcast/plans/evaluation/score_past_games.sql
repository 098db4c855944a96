-- uses: live_game_scores
SELECT season, week, home_team, away_team, home_win, p_raw, p_home FROM live_game_scores
