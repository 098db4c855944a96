-- uses: bracket_game_chances, semifinal_chances
SELECT g.bracket_id, home_team AS finalist_0, away_team AS finalist_1, unnest([home_team, away_team]) AS champion,
       h.reach_prob * a.reach_prob AS pairing_prob,
       h.reach_prob * a.reach_prob * unnest([p_home, 1 - p_home]) AS path_prob
FROM bracket_game_chances AS g
JOIN semifinal_chances AS h ON h.bracket_id = g.bracket_id AND h.team = home_team
JOIN semifinal_chances AS a ON a.bracket_id = g.bracket_id AND a.team = away_team
WHERE round_no = 2
