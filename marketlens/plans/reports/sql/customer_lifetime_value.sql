SELECT if(orders > 1, 'repeat', 'one time') AS customer_type,
       avg(spend) AS average_total_value, avg(orders) AS average_total_orders_placed
FROM (
    SELECT count(DISTINCT order_id) AS orders, sum(price + freight_value) AS spend
    FROM shop_orders LEFT JOIN order_items USING (order_id) LEFT JOIN customers USING (customer_id)
    GROUP BY customer_unique_id
)
GROUP BY customer_type
