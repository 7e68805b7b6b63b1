SELECT order_status, count(*) AS number_of_orders, (SELECT count(*) FROM shop_orders) AS total_orders,
       (100 * count(*) / (SELECT count(*) FROM shop_orders))::DECIMAL(18, 12)::DECIMAL(9, 6) AS percentage_of_total
FROM shop_orders
GROUP BY order_status
