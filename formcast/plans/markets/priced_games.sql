-- Each game once, with its lines as numbers and probabilities.
-- uses: line_numbers
SELECT g.*, s.number AS spread, h.number AS home_odds, a.number AS away_odds,
       coalesce(s.number, 0) AS spread_line_home,
       coalesce(h.implied, 0) AS market_home_prob,
       coalesce(a.implied, 0) AS market_away_prob,
       market_home_prob - market_away_prob AS market_prob_diff,
       h.implied / (h.implied + a.implied) AS fair_home_prob
FROM (SELECT DISTINCT * EXCLUDE (game_notes) FROM schedules) AS g
LEFT JOIN line_numbers AS s ON s.text = g.spread_line
LEFT JOIN line_numbers AS h ON h.text = g.home_moneyline
LEFT JOIN line_numbers AS a ON a.text = g.away_moneyline
