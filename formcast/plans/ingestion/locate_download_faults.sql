-- uses: metric_slots
WITH files AS (
    SELECT file_id, dataset, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM raw_files
    WHERE dataset IN ('schedules', 'team_stats')
), records AS (
    SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                             lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c)) AS cells
    FROM (SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no FROM files)
    WHERE line <> ''
), data_lines AS (
    SELECT *, first(cells) OVER in_file AS header,
           CASE WHEN line = first(line) OVER in_file THEN 'repeated_header'
                WHEN len(cells) <> len(first(cells) OVER in_file) THEN 'cell_count' END AS line_problem
    FROM records
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1
), used (dataset, kind, is_key, spellings) AS (
    SELECT unnest(['schedules', 'team_stats']), 'integer', true, name FROM (VALUES ('season'), ('week')) AS keys (name)
    UNION ALL SELECT 'schedules', 'text', true, unnest(['home_team', 'away_team', 'game_type'])
    UNION ALL SELECT 'schedules', 'integer', false, unnest(['home_rest', 'away_rest', 'div_game'])
    UNION ALL SELECT 'schedules', 'number', false, unnest([
        'home_score', 'away_score', 'spread_line',
        'home_moneyline home_ml moneyline_home home_money_line', 'away_moneyline away_ml moneyline_away away_money_line'
    ])
    UNION ALL SELECT 'team_stats', 'text', true, unnest(['team', 'season_type'])
    UNION ALL SELECT 'team_stats', 'number', false, metric FROM metric_slots
), used_cells AS (
    SELECT file_id, dataset, line_no, kind, is_key, column_name, cells[list_position(header, column_name)] AS raw_text
    FROM (
        SELECT *, coalesce(
            list_filter(string_split(spellings, ' '), lambda name: list_contains(header, name))[1], spellings
        ) AS column_name
        FROM data_lines JOIN used USING (dataset)
        WHERE line_problem IS NULL
    )
), judged AS (
    SELECT *, CASE
        WHEN coalesce(raw_text, '') IN ('', 'NA', 'NaN') THEN if(is_key, 'missing_key', NULL)
        WHEN kind = 'integer' AND regexp_full_match(raw_text, ' *[+-]?[0-9]+ *')
             AND try_cast(raw_text AS INTEGER) IS NOT NULL THEN NULL
        WHEN kind = 'number' AND regexp_full_match(raw_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(raw_text AS DOUBLE)) THEN NULL
        WHEN kind <> 'text' THEN 'unreadable'
    END AS problem
    FROM used_cells
)
SELECT file_id, dataset, line_no, column_name, problem, raw_text,
       bool_or(is_key) OVER (PARTITION BY file_id, line_no) AS line_rejected
FROM judged
WHERE problem IS NOT NULL
UNION ALL
SELECT file_id, dataset, line_no, '', line_problem, line, true FROM data_lines WHERE line_problem IS NOT NULL
UNION ALL
SELECT file_id, dataset, 0, '', 'no_header', NULL, false FROM files ANTI JOIN records USING (file_id)
