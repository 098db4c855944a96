-- uses: priced_updates
SELECT season, week, home_team, away_team, count(*) AS n_quotes,
       first(fair_home_prob ORDER BY published_at, update_id) AS open_prob,
       last(fair_home_prob ORDER BY published_at, update_id) AS close_prob,
       last(spread ORDER BY published_at, update_id) AS close_spread,
       max(published_at) AS closed_at
FROM priced_updates
JOIN (SELECT DISTINCT season, week, home_team, away_team, kickoff AS starts_at FROM schedules)
    USING (season, week, home_team, away_team)
WHERE change_type <> 'delete' AND fair_home_prob IS NOT NULL AND published_at < starts_at
GROUP BY ALL
