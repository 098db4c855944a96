-- Each update once, with its lines as numbers and probabilities.
WITH numbers AS (
    SELECT text, try_cast(trim(text, ' ') AS DOUBLE) AS number,
           CASE WHEN number < 0 THEN -number / (100 - number) ELSE 100 / (number + 100) END AS implied
    FROM (SELECT DISTINCT unnest([spread_line, home_moneyline, away_moneyline]) AS text FROM schedule_updates)
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(number)
)
SELECT u.*, s.number AS spread, h.number AS home_odds, a.number AS away_odds,
       h.implied AS home_implied, a.implied AS away_implied, h.implied / (h.implied + a.implied) AS fair_home_prob
FROM (SELECT DISTINCT * FROM schedule_updates) AS u
LEFT JOIN numbers AS s ON s.text = u.spread_line
LEFT JOIN numbers AS h ON h.text = u.home_moneyline
LEFT JOIN numbers AS a ON a.text = u.away_moneyline
