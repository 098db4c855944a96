-- uses: score_matchups
SELECT matchup_id, if(p_home >= 0.5, home_team, away_team) AS pick,
       round(100 * if(p_home >= 0.5, p_home, 1 - p_home), 2) AS win_pct
FROM score_matchups
