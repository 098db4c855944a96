-- uses: priced_games
WITH bookings AS (
    SELECT season, week, team, count(*) AS n_games
    FROM (SELECT season, week, unnest(list_distinct([home_team, away_team])) AS team FROM priced_games)
    GROUP BY ALL
), flags AS (
    SELECT g.season, g.week, g.home_team, g.away_team,
           copies.n_rows > 1 AS repeated_row,
           g.home_team = g.away_team AS self_play,
           h.n_games > 1 OR a.n_games > 1 AS double_booked,
           game_type NOT IN ('REG', 'QF', 'SF', 'FINAL') AS unknown_game_type,
           coalesce(isnan(home_score), true) <> coalesce(isnan(away_score), true) AS one_score,
           home_rest IS NULL OR away_rest IS NULL OR div_game IS NULL AS missing_context,
           (spread_line IS NOT NULL AND spread IS NULL)
               OR (home_moneyline IS NOT NULL AND home_odds IS NULL)
               OR (away_moneyline IS NOT NULL AND away_odds IS NULL) AS unreadable_line,
           (home_odds IS NULL) <> (away_odds IS NULL) AS one_moneyline
    FROM priced_games AS g
    JOIN (SELECT season, week, home_team, away_team, count(*) AS n_rows FROM schedules GROUP BY ALL) AS copies
        USING (season, week, home_team, away_team)
    JOIN bookings AS h ON h.season = g.season AND h.week = g.week AND h.team = g.home_team
    JOIN bookings AS a ON a.season = g.season AND a.week = g.week AND a.team = g.away_team
)
SELECT season, week, home_team, away_team, problem
FROM flags UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (season, week, home_team, away_team))))
WHERE found
