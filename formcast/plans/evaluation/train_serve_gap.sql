-- uses: live_game_scores, form_differences, live_terms
WITH sums AS (
    SELECT g.season, g.week, g.home_team, g.away_team, g.home_win, g.p_home, t.component, t.slope, t.intercept,
           sum(t.weight * if(t.term IN ('intercept', 'home_field'), 1,
                             coalesce(home_mean, 0) - coalesce(away_mean, 0))) AS z
    FROM live_game_scores AS g
    JOIN live_terms AS t ON true
    LEFT JOIN form_differences AS v
        ON v.season = g.season AND v.week = g.week AND v.home_team = g.home_team AND v.away_team = g.away_team
       AND v.feature = t.term
    GROUP BY ALL
), served AS (
    SELECT season, home_win, p_home, 1 / (1 + exp(-(slope * avg(1 / (1 + exp(-z))) + intercept))) AS p_served
    FROM sums
    GROUP BY season, week, home_team, away_team, home_win, p_home, slope, intercept
)
SELECT season, count(*) AS n_games,
       avg((p_home - home_win) ** 2) AS full_brier, avg((p_served - home_win) ** 2) AS served_brier,
       avg(abs(p_home - p_served)) AS mean_gap, max(abs(p_home - p_served)) AS max_gap,
       count(*) FILTER ((p_home >= 0.5) <> (p_served >= 0.5)) AS n_flipped
FROM served
GROUP BY season
