-- uses: priced_updates
SELECT season, week, home_team, away_team, update_id, published_at, coalesce(spread, 0) AS spread_line_home,
       coalesce(home_implied, 0) AS market_home_prob, coalesce(away_implied, 0) AS market_away_prob,
       market_home_prob - market_away_prob AS market_prob_diff
FROM priced_updates
WINDOW newest_first AS (PARTITION BY season, week, home_team, away_team ORDER BY published_at DESC, update_id DESC)
QUALIFY row_number() OVER newest_first = 1 AND change_type <> 'delete'
