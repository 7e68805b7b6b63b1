WITH counts AS (
    SELECT column_name, coalesce(cell, 'unknown') AS value, count(*) AS value_count
    FROM ({{export_cells}})
    WHERE column_name IN ('customer_city', 'customer_state', 'seller_city', 'seller_state', 'geolocation_state',
                          'order_status', 'payment_type', 'review_score', 'product_category_name')
      AND table_name <> 'category_translation'
    GROUP BY ALL
)
SELECT *, 100 * value_count / sum(value_count) OVER (PARTITION BY column_name) AS pct,
       100 * sum(value_count) OVER (PARTITION BY column_name ORDER BY value_count DESC, value)
           / sum(value_count) OVER (PARTITION BY column_name) AS cumulative_pct
FROM counts
