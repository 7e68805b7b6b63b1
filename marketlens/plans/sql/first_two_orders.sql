SELECT customer_unique_id, times[1] AS first_order_date, times[2] AS second_order_date,
       (epoch_us(times[2]) - epoch_us(times[1])) // 1000000 AS seconds_between_orders,
       (seconds_between_orders // 86400)::INTEGER AS days_between_orders
FROM (
    SELECT customer_unique_id, list(order_purchase_timestamp ORDER BY order_purchase_timestamp) AS times
    FROM shop_orders JOIN customers USING (customer_id)
    GROUP BY customer_unique_id
)
