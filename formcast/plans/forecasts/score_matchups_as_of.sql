-- uses: metric_cells, form_frames, live_terms
WITH requests AS (
    SELECT DISTINCT * FROM matchups
), known AS (
    SELECT matchup_id, sign, s.team, s.week,
           row_number() OVER (PARTITION BY matchup_id, sign ORDER BY week DESC) - 1 AS age
    FROM (SELECT *, unnest([home_team, away_team]) AS team, unnest([1, -1]) AS sign FROM requests) AS r
    JOIN (SELECT DISTINCT team, week, published_at FROM team_stats WHERE season = 2025 AND season_type = 'REG') AS s
        ON s.team = r.team AND s.published_at <= r.requested_at
), weeks AS (
    SELECT matchup_id, max(week) FILTER (sign = 1) AS home_week, max(week) FILTER (sign = -1) AS away_week
    FROM known
    GROUP BY ALL
    HAVING count(DISTINCT sign) = 2
), used AS (
    SELECT team, week, n_back, value, prefix || '_' || metric || '_diff' AS term
    FROM metric_cells, form_frames
    WHERE season = 2025 AND term IN (SELECT term FROM live_terms)
), inputs AS (
    SELECT matchup_id, term, sum(sign * mean) AS input
    FROM (SELECT matchup_id, sign, term, avg(value) AS mean
          FROM known JOIN used USING (team, week)
          WHERE age BETWEEN 1 AND n_back
          GROUP BY ALL)
    GROUP BY ALL
    UNION ALL
    SELECT matchup_id, unnest(['intercept', 'home_field']), unnest([1, if(isfinite(home_field), home_field, 0)])
    FROM requests
), sums AS (
    SELECT matchup_id, home_week, away_week, component, slope, intercept, sum(weight * coalesce(input, 0)) AS z
    FROM (FROM weeks, live_terms)
    LEFT JOIN inputs USING (matchup_id, term)
    GROUP BY ALL
)
SELECT matchup_id, home_week, away_week, 1 / (1 + exp(-(slope * avg(1 / (1 + exp(-z))) + intercept))) AS p_home
FROM sums
GROUP BY matchup_id, home_week, away_week, slope, intercept
