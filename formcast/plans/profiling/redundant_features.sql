-- A correlation is the cosine between two centred columns.
-- uses: split_feature_values
WITH columns AS (
    SELECT feature, list(centred ORDER BY season, week, home_team, away_team) AS centred
    FROM (
        SELECT *, value - avg(value) OVER (PARTITION BY feature) AS centred
        FROM split_feature_values
        WHERE split = 'train'
    )
    GROUP BY feature
    HAVING min(value) < max(value)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, list_cosine_similarity(a.centred, b.centred) AS correlation
FROM columns AS a
JOIN columns AS b ON a.feature < b.feature
WHERE abs(round(correlation, 9)) >= 0.95
