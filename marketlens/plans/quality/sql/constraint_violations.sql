SELECT table_name, column_name, rule, count(*) AS violations, min(record_id) AS first_record_id
FROM (
    SELECT table_name, column_name, rule, record_id FROM ({{dropped_cells}}) WHERE rule IS NOT NULL
    UNION ALL
    SELECT table_name, '*', if(malformed, 'shape', 'key'), record_id FROM ({{dropped_rows}}) WHERE malformed OR repeated
)
GROUP BY ALL
