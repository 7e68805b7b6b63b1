SELECT order_purchase_timestamp::DATE AS order_date, order_status,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(price)::DECIMAL(20, 2) AS product_revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight_revenue,
       sum(price + freight_value)::DECIMAL(20, 2) AS gmv
FROM order_items
JOIN shop_orders USING (order_id)
JOIN customers USING (customer_id)
GROUP BY order_date, order_status
