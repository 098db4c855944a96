-- uses: forecast_brackets, team_strengths
WITH teams AS (
    SELECT * FROM forecast_brackets JOIN team_strengths USING (team) WHERE season = 2025
), finals AS (
    SELECT h.bracket_id, h.team AS home_team, a.team AS away_team, h.reach_prob * a.reach_prob AS pairing_prob,
           1 / (1 + exp(-(h.intercept + h.slope * list_avg(list_transform(h.strength, lambda own, k:
               1 / (1 + exp(-(h.base[k] + own - a.strength[k])))))))) AS p_home
    FROM teams AS h
    JOIN teams AS a ON a.bracket_id = h.bracket_id AND h.side = 1 AND a.side = 0
), swapped AS (
    SELECT bracket_id, team, sum(pairing_prob * chance) AS swapped_prob
    FROM (SELECT *, unnest([home_team, away_team]) AS team, unnest([p_home, 1 - p_home]) AS chance FROM finals)
    GROUP BY ALL
)
SELECT bracket_id, team, title_prob, swapped_prob, (title_prob + swapped_prob) / 2 AS neutral_prob
FROM forecast_brackets
JOIN swapped USING (bracket_id, team)
