SELECT order_id, coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS order_gmv
FROM order_items
GROUP BY order_id
