WITH numbers AS (SELECT table_name, column_name, TRY_CAST(cell AS DOUBLE) AS x FROM ({{export_cells}}))
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM ({{export_columns}}) LEFT JOIN numbers USING (table_name, column_name)
WHERE data_type = 'INTEGER' OR data_type LIKE 'DECIMAL%'
GROUP BY table_name, column_name
