-- One row per record of the files with a complete header, with its parsed cells as a map of texts.
WITH gathered AS (
    SELECT file_id, drop_date, table_name, record_id, malformed,
           NOT malformed AND count(rule) = 0 AS valid,
           count(*) FILTER (rule = 'type') AS bad_cells,
           list(parsed ORDER BY column_name) FILTER (in_key) AS row_key,
           map(list(column_name), list(parsed)) AS cells
    FROM ({{dropped_cells}})
    GROUP BY file_id, drop_date, table_name, record_id, malformed
)
SELECT *, valid AND row_number() OVER (PARTITION BY file_id, valid, row_key ORDER BY record_id) > 1 AS repeated
FROM gathered
