-- Every term of the bundle in use with its input, for each request that can be scored.
-- uses: matchup_inputs, live_terms
SELECT m.*, t.*, if(t.term = 'intercept', 1, coalesce(i.value, 0)) AS input
FROM (SELECT DISTINCT matchup_id, home_team, away_team FROM matchup_inputs) AS m
JOIN live_terms AS t ON true
LEFT JOIN matchup_inputs AS i ON i.matchup_id = m.matchup_id AND i.feature = t.term
