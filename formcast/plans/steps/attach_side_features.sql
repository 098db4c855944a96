-- uses: labelled_games, rolling_features
SELECT g.season, g.week, home_team, away_team, h.form_means AS home_form, a.form_means AS away_form
FROM labelled_games AS g
LEFT JOIN rolling_features AS h ON h.season = g.season AND h.week = g.week AND h.team = home_team
LEFT JOIN rolling_features AS a ON a.season = g.season AND a.week = g.week AND a.team = away_team
