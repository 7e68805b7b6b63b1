SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
       count(DISTINCT order_id) AS total_orders,
       sum(coalesce(price, 0))::DECIMAL(20, 2) AS total_price,
       sum(coalesce(freight_value, 0))::DECIMAL(20, 2) AS total_freight_value,
       (total_price + total_freight_value)::DECIMAL(20, 2) AS gmv
FROM order_items JOIN shop_orders USING (order_id)
GROUP BY month
