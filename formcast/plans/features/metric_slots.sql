-- The metrics of team_stats in column order, numbered from 0.
SELECT column_name AS metric, row_number() OVER () - 1 AS slot
FROM (DESCRIBE team_stats)
WHERE column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') AND column_name NOT IN ('season', 'week')
