-- uses: matchup_terms, score_matchups
WITH sums AS (
    SELECT matchup_id, feature, input_value, component, slope, intercept,
           sum(if(term = feature, 0, weight * input)) AS z
    FROM matchup_terms
    JOIN (SELECT DISTINCT matchup_id, term AS feature, input AS input_value
          FROM matchup_terms WHERE term <> 'intercept') USING (matchup_id)
    GROUP BY ALL
), effects AS (
    SELECT matchup_id, feature, input_value,
           p_home - 1 / (1 + exp(-(slope * avg(1 / (1 + exp(-z))) + intercept))) AS effect
    FROM sums
    JOIN score_matchups USING (matchup_id)
    GROUP BY matchup_id, feature, input_value, p_home, slope, intercept
)
SELECT matchup_id,
       (row_number() OVER largest_first)::INTEGER AS effect_rank,
       feature, input_value, effect
FROM effects
WHERE round(abs(effect), 9) > 0
WINDOW largest_first AS (PARTITION BY matchup_id ORDER BY round(abs(effect), 9) DESC, feature)
QUALIFY effect_rank <= 3
