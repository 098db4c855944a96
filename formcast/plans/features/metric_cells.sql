-- One row per team-week and metric: the cell as given, and its value if that is finite.
-- uses: metric_slots
SELECT season, week, team, season_type, league, opponent_team, published_at, metric, slot, given,
       CASE WHEN isfinite(given) THEN given END AS value
FROM (
    SELECT DISTINCT season, week, team, season_type, league, opponent_team, published_at,
           COLUMNS(
               * EXCLUDE (season, week, team, season_type, league, opponent_team, published_at, is_official)
           )::DOUBLE
    FROM team_stats
) UNPIVOT INCLUDE NULLS (
    given FOR metric IN (COLUMNS(* EXCLUDE (season, week, team, season_type, league, opponent_team, published_at)))
)
JOIN metric_slots USING (metric)
