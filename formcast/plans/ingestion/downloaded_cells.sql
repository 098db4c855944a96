-- One row per cell of every line that has as many cells as its file's header, which is line 1.
WITH files AS (
    SELECT * EXCLUDE (body),
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                       lambda l: l <> '') AS lines
    FROM raw_files
), records AS (
    SELECT * EXCLUDE (line),
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c)) AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), cells AS (
    SELECT r.* EXCLUDE (cells), generate_subscripts(r.cells, 1) - 1 AS slot,
           unnest(header.cells) AS column_name, unnest(r.cells) AS cell
    FROM records AS r
    JOIN records AS header ON header.file_id = r.file_id AND header.line_no = 1 AND len(header.cells) = len(r.cells)
)
SELECT * EXCLUDE (cell), if(cell IN ('', 'NA', 'NaN'), NULL, cell) AS text,
       regexp_full_match(text, ' *[+-]?[0-9]+ *') AS is_integer,
       regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_decimal,
       if(is_integer, try_cast(text AS INTEGER), NULL) AS whole,
       if(is_decimal AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number
FROM cells
