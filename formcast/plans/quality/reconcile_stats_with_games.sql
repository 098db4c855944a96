WITH scheduled AS (
    SELECT season, week, team, bool_or(coalesce(NOT isnan(home_score) AND NOT isnan(away_score), false)) AS played
    FROM (SELECT *, unnest([home_team, away_team]) AS team FROM schedules)
    GROUP BY ALL
), reported AS (
    SELECT DISTINCT season, week, team, true AS has_stats FROM team_stats
)
SELECT season, week, team,
       CASE WHEN played THEN 'no_stats' WHEN played IS NULL THEN 'no_game' ELSE 'no_result' END AS problem
FROM scheduled
FULL JOIN reported USING (season, week, team)
WHERE coalesce(played, false) <> coalesce(has_stats, false)
