-- The inputs that are known for each request whose teams both have a snapshot. All others are 0.
-- uses: snapshot_means
WITH differences AS (
    SELECT m.*, h.name || '_diff' AS feature, h.mean - a.mean AS value
    FROM (SELECT DISTINCT * FROM matchups) AS m
    JOIN snapshot_means AS h ON h.season = 2025 AND h.team = m.home_team
    JOIN snapshot_means AS a ON a.season = 2025 AND a.team = m.away_team AND a.slot = h.slot
)
SELECT matchup_id, home_team, away_team, feature, value FROM differences
UNION ALL
SELECT DISTINCT matchup_id, home_team, away_team, 'home_field', if(isfinite(home_field), home_field, 0)
FROM differences
