SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'missing'
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'Late'
            ELSE 'On Time' END AS delivery_category,
       count(*) AS count_orders_category,
       (count(*) / sum(count(*)) OVER ())::DECIMAL(18, 14)::DECIMAL(9, 6) AS proportion
FROM shop_orders
WHERE order_status = 'delivered'
GROUP BY delivery_category
