SELECT * REPLACE (
    nullif(game_type, '') AS game_type, nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team,
    if(isnan(home_score), NULL, home_score) AS home_score, if(isnan(away_score), NULL, away_score) AS away_score,
    nullif(spread_line, '') AS spread_line,
    nullif(home_moneyline, '') AS home_moneyline, nullif(away_moneyline, '') AS away_moneyline,
    nullif(league, '') AS league, nullif(game_notes, '') AS game_notes
)
FROM schedules
