WITH parsed AS ({{dropped_rows}}),
present AS (
    SELECT drop_date, table_name,
           (SELECT count(*) FROM drop_records WHERE file_id = headers.file_id) AS records,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string(extra, ','), '') AS extra_columns,
           if(len(missing) = 0, (SELECT count(*) FROM parsed WHERE file_id = headers.file_id AND NOT valid), NULL)
               AS invalid_records
    FROM ({{drop_headers}}) AS headers
),
expected AS (
    SELECT DISTINCT drop_date, unnest(['shop_orders', 'order_items', 'order_payments', 'order_reviews']) AS table_name
    FROM drop_files
)
SELECT *, CASE WHEN missing_columns <> '' THEN 'bad_header' WHEN records = 0 THEN 'empty'
               WHEN invalid_records > 0 THEN 'rejected' ELSE 'accepted' END AS verdict
FROM present
UNION ALL BY NAME SELECT *, 'absent' AS verdict FROM expected ANTI JOIN present USING (drop_date, table_name)
