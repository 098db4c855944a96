-- uses: downloaded_cells
SELECT file_id, slot::INTEGER AS slot, column_name,
       count(text) FILTER (line_no > 1) AS n_present,
       count(*) FILTER (line_no > 1 AND text IS NULL) AS n_missing,
       CASE WHEN n_present = 0 THEN 'empty'
            WHEN bool_and(is_integer) FILTER (line_no > 1) THEN 'integer'
            WHEN bool_and(is_decimal OR trim(text, ' ') IN ('inf', '-inf')) FILTER (line_no > 1) THEN 'double'
            WHEN bool_and(lower(trim(text, ' ')) IN ('true', 'false')) FILTER (line_no > 1) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       dataset = 'team_stats' AND inferred_type IN ('empty', 'integer', 'double')
           AND column_name NOT IN ('season', 'week') AS is_metric
FROM downloaded_cells
GROUP BY file_id, dataset, slot, column_name
