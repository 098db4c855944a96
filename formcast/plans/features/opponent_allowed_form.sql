-- uses: metric_cells
SELECT own.season, own.week, own.team, own.metric,
       avg(other.value) OVER (games ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS w3,
       avg(other.value) OVER (games ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS w8,
       avg(other.value) OVER (games ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_mean
FROM metric_cells AS own
LEFT JOIN metric_cells AS other
    ON other.season = own.season AND other.week = own.week AND other.team = own.opponent_team
   AND other.metric = own.metric
WHERE own.metric IN ('yards', 'pass_yards', 'rush_yards', 'turnovers')
WINDOW games AS (PARTITION BY own.season, own.team, own.metric ORDER BY own.week)
