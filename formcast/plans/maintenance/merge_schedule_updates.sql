WITH versions AS (
    SELECT * EXCLUDE (game_notes) FROM schedules
    UNION ALL BY NAME
    SELECT * FROM schedule_updates
)
SELECT season, week, home_team, away_team, game_type, home_score, away_score, home_rest, away_rest, div_game,
       spread_line, home_moneyline, away_moneyline, league, kickoff, update_id
FROM versions
QUALIFY row_number() OVER (
            PARTITION BY season, week, home_team, away_team ORDER BY published_at DESC NULLS LAST, update_id DESC
        ) = 1
    AND change_type IS DISTINCT FROM 'delete'
