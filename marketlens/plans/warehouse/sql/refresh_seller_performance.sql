WITH entries AS (
    SELECT order_id, seller_id, sum(price) AS revenue,
           order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS days_early
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, count(*) AS total_orders_fulfilled, sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       avg(score) AS average_review_score, count(score) AS review_volume,
       avg(days_early) AS average_delivery_delay_in_days,
       count(*) FILTER (days_early = 0) AS count_of_on_time_deliveries
FROM entries LEFT JOIN ({{order_scores}}) USING (order_id)
GROUP BY seller_id
