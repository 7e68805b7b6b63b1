SELECT order_items.*, customer_state,
       (freight_value * 100)::BIGINT / nullif((price * 100)::BIGINT, 0) AS ratio
FROM order_items
JOIN shop_orders USING (order_id)
JOIN customers USING (customer_id)
