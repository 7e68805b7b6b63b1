WITH counts AS (
    SELECT 'shop_orders' AS table_name, count(*) AS copies FROM shop_orders AS whole GROUP BY whole
    UNION ALL SELECT 'order_items', count(*) FROM order_items AS whole GROUP BY whole
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments AS whole GROUP BY whole
    UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews AS whole GROUP BY whole
    UNION ALL SELECT 'customers', count(*) FROM customers AS whole GROUP BY whole
    UNION ALL SELECT 'sellers', count(*) FROM sellers AS whole GROUP BY whole
    UNION ALL SELECT 'products', count(*) FROM products AS whole GROUP BY whole
    UNION ALL SELECT 'category_translation', count(*) FROM category_translation AS whole GROUP BY whole
    UNION ALL SELECT 'geolocation', count(*) FROM geolocation AS whole GROUP BY whole
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_rows,
       row_count - distinct_rows AS extra_copies, count(*) FILTER (copies > 1) AS repeated_rows,
       coalesce(max(copies), 0) AS max_copies
FROM (SELECT DISTINCT table_name FROM ({{export_columns}})) LEFT JOIN counts USING (table_name)
GROUP BY table_name
