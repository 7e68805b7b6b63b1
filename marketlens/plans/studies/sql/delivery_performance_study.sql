WITH delivered AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
           CASE WHEN order_delivered_customer_date < order_estimated_delivery_date THEN 'Early'
                WHEN order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 1 DAY THEN 'Late'
                ELSE 'On Time' END AS outcome,
           unnest(['Early', 'On Time', 'Late']) AS bucket
    FROM shop_orders
    WHERE order_status = 'delivered'
),
counts AS (
    SELECT month, bucket, count(*) FILTER (outcome = bucket) AS order_count, count(*) AS in_month
    FROM delivered
    GROUP BY month, bucket
)
SELECT month, bucket, order_count, 100 * order_count / in_month AS pct_of_month,
       sum(order_count) OVER (PARTITION BY bucket) / sum(in_month) OVER (PARTITION BY bucket) AS overall_share
FROM counts
