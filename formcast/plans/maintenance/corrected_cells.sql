-- Every metric cell after its latest correction.
-- uses: metric_cells
WITH latest AS (
    SELECT *, CASE WHEN regexp_full_match(new_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   THEN try_cast(trim(new_value, ' ') AS DOUBLE) END AS number
    FROM stat_corrections
    QUALIFY row_number() OVER (
        PARTITION BY season, week, team, metric ORDER BY published_at DESC, correction_id DESC
    ) = 1
)
SELECT season, week, team, season_type, metric, slot, correction_id,
       CASE WHEN correction_id IS NULL THEN value WHEN isfinite(number) THEN number END AS value
FROM metric_cells
LEFT JOIN latest USING (season, week, team, metric)
