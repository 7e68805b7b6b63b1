SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_pct, count(DISTINCT cell) AS distinct_count
FROM ({{export_columns}}) LEFT JOIN ({{export_cells}}) AS cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
