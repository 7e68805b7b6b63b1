SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
       count(DISTINCT order_id) AS order_count,
       sum(coalesce(price, 0))::DECIMAL(20, 2) AS total_sales,
       sum(coalesce(freight_value, 0))::DECIMAL(20, 2) AS total_freight_value,
       (total_sales + total_freight_value)::DECIMAL(20, 2) AS total_gmv
FROM shop_orders LEFT JOIN order_items USING (order_id)
GROUP BY month
