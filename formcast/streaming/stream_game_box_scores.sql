SELECT DISTINCT g.season, g.week, home_team, away_team, greatest(h.published_at, a.published_at) AS ready_at,
       (home_score > away_score)::INTEGER AS home_win,
       h.yards AS home_yards, a.yards AS away_yards, h.turnovers AS home_turnovers, a.turnovers AS away_turnovers
FROM schedules AS g
JOIN team_stats AS h ON h.season = g.season AND h.week = g.week AND h.team = home_team
JOIN team_stats AS a ON a.season = g.season AND a.week = g.week AND a.team = away_team
WHERE NOT isnan(home_score) AND NOT isnan(away_score)
  AND least(h.published_at, a.published_at) >= kickoff
  AND epoch_us(ready_at) - epoch_us(kickoff) <= 168 * 3600000000
