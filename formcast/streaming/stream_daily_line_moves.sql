-- uses: priced_updates
SELECT season, week, home_team, away_team, make_timestamp(epoch_us(published_at))::DATE AS quote_day,
       count(*) AS n_quotes,
       first(fair_home_prob ORDER BY published_at, update_id) AS open_prob,
       min(fair_home_prob) AS low_prob, max(fair_home_prob) AS high_prob,
       last(fair_home_prob ORDER BY published_at, update_id) AS close_prob
FROM priced_updates
WHERE change_type <> 'delete' AND fair_home_prob IS NOT NULL
GROUP BY ALL
