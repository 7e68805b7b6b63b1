WITH counts AS (SELECT *, count(*) AS copies FROM ({{export_cells}}) WHERE cell IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS value_count, count(cell) AS distinct_count,
       first(cell ORDER BY copies DESC, cell) AS top_value, coalesce(max(copies), 0) AS top_count
FROM ({{export_columns}}) LEFT JOIN counts USING (table_name, column_name)
WHERE data_type = 'VARCHAR'
GROUP BY table_name, column_name
