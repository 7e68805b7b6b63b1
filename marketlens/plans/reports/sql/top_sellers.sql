WITH totals AS (
    SELECT seller_id, sum(price)::DECIMAL(20, 2) AS total_revenue, count(DISTINCT order_id) AS distinct_order_count
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY seller_id
),
lists AS (
    SELECT 'orders' AS ranked_by,
           row_number() OVER (ORDER BY distinct_order_count DESC, seller_id)::INTEGER AS place, *
    FROM totals
    UNION ALL
    SELECT 'revenue', row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id)::INTEGER, * FROM totals
)
SELECT * FROM lists WHERE place <= 10
