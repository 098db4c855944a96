-- uses: bracket_game_chances, forecast_brackets
SELECT bracket_id, 'semifinal_' || side AS stage, if(p_home >= 0.5, home_team, away_team) AS pick,
       round(100 * if(p_home >= 0.5, p_home, 1 - p_home), 2) AS win_pct
FROM bracket_game_chances
WHERE n_teams = 4 AND round_no = 1
UNION ALL
SELECT bracket_id, 'title', team, round(100 * title_prob, 2) FROM forecast_brackets WHERE title_rank = 1
