-- Per team and season, lists with one entry per base model: the team's weighted form, the model's
-- intercept and its weight of home_field. A matchup's log-odds follow from two such rows.
-- uses: snapshot_means, live_terms
WITH sums AS (
    SELECT teams.season, teams.team, teams.league, component, slope, intercept,
           coalesce(sum(weight * mean), 0) AS strength,
           coalesce(sum(weight) FILTER (term = 'intercept'), 0) AS base,
           coalesce(sum(weight) FILTER (term = 'home_field'), 0) AS venue
    FROM (SELECT DISTINCT season, team, league FROM snapshot_means) AS teams
    JOIN live_terms ON true
    LEFT JOIN snapshot_means AS s ON s.season = teams.season AND s.team = teams.team AND s.name || '_diff' = term
    GROUP BY ALL
)
SELECT season, team, league, slope, intercept, list(strength ORDER BY component) AS strength,
       list(base ORDER BY component) AS base, list(venue ORDER BY component) AS venue
FROM sums
GROUP BY ALL
