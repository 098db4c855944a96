-- uses: bracket_paths, semifinal_chances
SELECT bracket_id, team, side, reach_prob, title_prob,
       (row_number() OVER (PARTITION BY bracket_id ORDER BY round(title_prob, 9) DESC, team))::INTEGER AS title_rank
FROM semifinal_chances
JOIN (SELECT bracket_id, champion AS team, sum(path_prob) AS title_prob FROM bracket_paths GROUP BY ALL)
    USING (bracket_id, team)
