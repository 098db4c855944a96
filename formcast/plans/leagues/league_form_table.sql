-- uses: lagged_means
SELECT season, week, team, league, mean AS w8_yards,
       count(*) OVER teams AS n_teams, avg(mean) OVER teams AS league_mean,
       rank() OVER (teams ORDER BY round(mean, 9) DESC) AS form_rank,
       percent_rank() OVER (teams ORDER BY round(mean, 9)) AS share_below
FROM lagged_means
WHERE name = 'w8_yards' AND mean IS NOT NULL
WINDOW teams AS (PARTITION BY league, season, week)
