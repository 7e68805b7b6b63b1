WITH people AS (
    SELECT customer_unique_id,
           ((SELECT max(order_purchase_timestamp)::DATE FROM shop_orders)
            - max(order_purchase_timestamp)::DATE)::INTEGER
               AS recency_days,
           count(DISTINCT order_id) AS frequency,
           sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS monetary
    FROM shop_orders JOIN customers USING (customer_id) LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
)
SELECT *,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_unique_id)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_unique_id)::INTEGER AS m_score
FROM people
