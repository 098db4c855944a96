-- One row per training game and form mean, with both teams' values.
-- uses: labelled_games, lagged_means
SELECT g.season, g.week, g.home_team, g.away_team, f.name || '_diff' AS feature, f.slot,
       h.mean AS home_mean, a.mean AS away_mean, coalesce(h.mean - a.mean, 0) AS value
FROM labelled_games AS g
JOIN (SELECT DISTINCT name, slot FROM lagged_means) AS f ON true
LEFT JOIN lagged_means AS h ON h.season = g.season AND h.week = g.week AND h.team = g.home_team AND h.slot = f.slot
LEFT JOIN lagged_means AS a ON a.season = g.season AND a.week = g.week AND a.team = g.away_team AND a.slot = f.slot
