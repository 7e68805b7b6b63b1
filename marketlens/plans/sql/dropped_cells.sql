-- One row per record and column of the files with a complete header: the parsed value as text, and the
-- first rule that the cell breaks.
WITH split AS (
    SELECT file_id, drop_date, table_name, names, record_id,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw_cells,
           array_to_string(raw_cells, ',') <> record_text OR len(raw_cells) <> len(names) AS malformed
    FROM drop_records JOIN ({{drop_headers}}) USING (file_id)
    WHERE len(missing) = 0
),
texts AS (
    SELECT * EXCLUDE (names, raw_cells),
           if(malformed, NULL, raw_cells[list_position(names, column_name)]) AS raw,
           nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS cell
    FROM split JOIN ({{export_columns}}) USING (table_name)
),
typed AS (
    SELECT *,
           CASE WHEN column_name LIKE '%zip_code_prefix' AND length(cell) < 5 THEN lpad(cell, 5, '0')
                WHEN data_type = 'VARCHAR' THEN cell
                WHEN data_type = 'INTEGER' AND regexp_full_match(cell, '-?[0-9]+')
                    THEN TRY_CAST(cell AS INTEGER)::VARCHAR
                WHEN data_type = 'TIMESTAMP' AND length(cell) = 19 AND TRY_CAST(cell AS TIMESTAMP)::VARCHAR = cell
                    THEN cell
                WHEN NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN NULL
                WHEN data_type = 'DECIMAL(10,2)' THEN TRY_CAST(cell AS DECIMAL(10, 2))::VARCHAR
                WHEN data_type = 'DECIMAL(10,8)' THEN TRY_CAST(cell AS DECIMAL(10, 8))::VARCHAR
                WHEN data_type = 'DECIMAL(11,8)' THEN TRY_CAST(cell AS DECIMAL(11, 8))::VARCHAR END AS parsed
    FROM texts
)
SELECT file_id, drop_date, table_name, record_id, malformed, column_name, in_key, parsed,
       CASE WHEN malformed THEN NULL ELSE {{broken_rule}} END AS rule
FROM typed
