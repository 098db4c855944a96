-- Each data line as maps from column name to text, integer and number; a repeated name means its first column.
-- uses: downloaded_cells
SELECT dataset, fetched_at, file_id, line_no,
       map_from_entries(list((column_name, text))) AS texts,
       map_from_entries(list((column_name, whole))) AS wholes,
       map_from_entries(list((column_name, number))) AS numbers
FROM (FROM downloaded_cells WHERE line_no > 1 QUALIFY slot = min(slot) OVER (PARTITION BY file_id, column_name))
GROUP BY ALL
