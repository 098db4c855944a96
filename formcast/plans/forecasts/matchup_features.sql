-- uses: matchup_inputs
SELECT m.matchup_id, list(coalesce(i.value, 0) ORDER BY f.slot) AS features
FROM (SELECT DISTINCT matchup_id FROM matchup_inputs) AS m
JOIN bundle_features AS f ON f.bundle = 'live'
LEFT JOIN matchup_inputs AS i ON i.matchup_id = m.matchup_id AND i.feature = f.feature
GROUP BY ALL
