-- uses: load_schedule_files, load_stat_files, form_frames
WITH means AS (
    SELECT season, week, team, 3 * slot + place AS slot,
           avg(value) OVER (
               PARTITION BY season, team, cells.slot, prefix ORDER BY week ROWS BETWEEN n_back PRECEDING AND 1 PRECEDING
           ) AS mean
    FROM (SELECT season, week, team, unnest(metric_values) AS value, generate_subscripts(metric_values, 1) AS slot
          FROM load_stat_files) AS cells,
         form_frames
), games AS (
    SELECT *, list_transform([home_moneyline, away_moneyline],
                             lambda m: coalesce(if(m < 0, -m / (100 - m), 100 / (m + 100)), 0)) AS implied
    FROM load_schedule_files
    WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT g.season, g.week, home_team, away_team, (home_score > away_score)::INTEGER AS home_win,
       list(coalesce(h.mean - a.mean, 0) ORDER BY f.slot) AS form_diffs,
       coalesce(home_rest::DOUBLE - away_rest, 0) AS rest_diff, coalesce(div_game, 0) AS div_game, 1 AS home_field,
       coalesce(spread_line, 0) AS spread_line_home, implied[1] - implied[2] AS market_prob_diff
FROM games AS g
JOIN (SELECT DISTINCT slot FROM means) AS f ON true
LEFT JOIN means AS h ON h.season = g.season AND h.week = g.week AND h.team = home_team AND h.slot = f.slot
LEFT JOIN means AS a ON a.season = g.season AND a.week = g.week AND a.team = away_team AND a.slot = f.slot
GROUP BY ALL
