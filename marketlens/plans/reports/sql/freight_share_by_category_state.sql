SELECT product_category_name, customer_state,
       avg(100 * freight_value / nullif(price, 0))::DECIMAL(26, 9)::DECIMAL(18, 2)
           AS average_freight_as_percentage_of_price,
       count(DISTINCT order_id) AS total_orders
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
WHERE order_status IN ('delivered', 'shipped', 'invoiced')
GROUP BY product_category_name, customer_state
HAVING total_orders >= 30
