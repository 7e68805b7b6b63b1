WITH delivered AS (
    SELECT order_id, order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS days_early
    FROM shop_orders
    WHERE order_status = 'delivered'
)
SELECT CASE WHEN days_early > 5 THEN 'very early'
            WHEN days_early BETWEEN 1 AND 5 THEN 'early'
            WHEN days_early = 0 THEN 'on time'
            WHEN days_early BETWEEN -2 AND -1 THEN 'slightly late'
            WHEN days_early BETWEEN -5 AND -3 THEN 'moderately late'
            ELSE 'very late' END AS delay_bucket,
       avg(review_score)::DECIMAL(28, 10)::DECIMAL(18, 2) AS average_review
FROM delivered LEFT JOIN ({{counted_reviews}}) USING (order_id)
GROUP BY delay_bucket
