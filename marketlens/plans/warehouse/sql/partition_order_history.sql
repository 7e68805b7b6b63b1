WITH listed AS (
    SELECT 'shop_orders' AS table_name, order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id FROM order_reviews
)
SELECT table_name, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM listed LEFT JOIN shop_orders USING (order_id)
GROUP BY ALL
