WITH cells AS (
    SELECT *, cell AS parsed FROM ({{export_cells}}) JOIN ({{export_columns}}) USING (table_name, column_name)
),
repeats(table_name, violations) AS (
    SELECT 'shop_orders', count(*) - count(DISTINCT order_id) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) - count(DISTINCT (order_id, order_item_id)) FROM order_items
    UNION ALL SELECT 'order_payments', count(*) - count(DISTINCT (order_id, payment_sequential)) FROM order_payments
    UNION ALL SELECT 'order_reviews', count(*) - count(DISTINCT review_id) FROM order_reviews
    UNION ALL SELECT 'customers', count(*) - count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'sellers', count(*) - count(DISTINCT seller_id) FROM sellers
    UNION ALL SELECT 'products', count(*) - count(DISTINCT product_id) FROM products
    UNION ALL SELECT 'category_translation', count(*) - count(DISTINCT product_category_name) FROM category_translation
    UNION ALL SELECT 'geolocation',
                     count(*) - count(DISTINCT (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng))
              FROM geolocation
)
SELECT table_name, column_name, rule, count(*) AS violations
FROM (SELECT *, {{broken_rule}} AS rule FROM cells)
WHERE rule IS NOT NULL
GROUP BY ALL
UNION ALL SELECT table_name, '*', 'key', violations FROM repeats WHERE violations > 0
