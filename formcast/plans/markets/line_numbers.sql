-- Every text in the lines of schedules that is a finite decimal, with the chance it implies as a moneyline.
SELECT text, try_cast(trim(text, ' ') AS DOUBLE) AS number,
       CASE WHEN number < 0 THEN -number / (100 - number) ELSE 100 / (number + 100) END AS implied
FROM (SELECT DISTINCT unnest([spread_line, home_moneyline, away_moneyline]) AS text FROM schedules)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(number)
