-- Each team's chance of reaching the final of its four-team bracket.
-- uses: bracket_game_chances
SELECT bracket_id, side::INTEGER AS side, unnest([home_team, away_team]) AS team,
       unnest([p_home, 1 - p_home]) AS reach_prob
FROM bracket_game_chances
WHERE n_teams = 4 AND round_no = 1
