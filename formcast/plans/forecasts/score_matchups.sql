-- uses: matchup_terms
SELECT matchup_id, home_team, away_team, avg(1 / (1 + exp(-z))) AS p_raw,
       1 / (1 + exp(-(slope * p_raw + intercept))) AS p_home
FROM (SELECT * EXCLUDE (term, weight, input), sum(weight * input) AS z FROM matchup_terms GROUP BY ALL)
GROUP BY matchup_id, home_team, away_team, slope, intercept
