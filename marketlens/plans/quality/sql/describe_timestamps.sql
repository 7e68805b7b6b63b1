WITH times AS (
    SELECT table_name, column_name, TRY_CAST(cell AS TIMESTAMP) AS moment, epoch_us(moment) / 1e6 AS x
    FROM ({{export_cells}})
)
SELECT table_name, column_name, count(x) AS value_count, min(moment) AS earliest, max(moment) AS latest,
       avg(x) AS mean_seconds, quantile_cont(x, 0.25) AS q1_seconds, median(x) AS median_seconds,
       quantile_cont(x, 0.75) AS q3_seconds
FROM ({{export_columns}}) LEFT JOIN times USING (table_name, column_name)
WHERE data_type = 'TIMESTAMP'
GROUP BY table_name, column_name
