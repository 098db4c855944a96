WITH games AS (
    SELECT season::VARCHAR AS by_season, if(div_game <> 0, 'division', 'other') AS by_division,
           CASE WHEN home_rest > away_rest THEN 'home'
                WHEN home_rest < away_rest THEN 'away'
                ELSE 'even' END AS by_rest,
           home_score - away_score AS margin
    FROM (SELECT DISTINCT * FROM schedules)
    WHERE game_type = 'REG' AND isfinite(home_score) AND isfinite(away_score)
)
SELECT coalesce(by_season, 'all') AS season_label, coalesce(by_division, 'all') AS division_label,
       coalesce(by_rest, 'all') AS rest_label,
       count(*) AS n_games, avg((margin > 0)::DOUBLE) AS home_win_rate, avg(margin) AS mean_margin
FROM games
GROUP BY CUBE (by_season, by_division, by_rest)
HAVING count(*) > 0
