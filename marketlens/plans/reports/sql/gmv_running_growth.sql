WITH months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
           sum(price + freight_value)::DECIMAL(20, 2) AS gmv
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY month
)
SELECT month, gmv,
       (sum(gmv) OVER calendar)::DECIMAL(20, 2) AS running_total,
       lag(gmv, 1, 0) OVER calendar AS previous_month_gmv,
       (100 * (gmv - previous_month_gmv) / nullif(previous_month_gmv, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS month_over_month_growth_percentage
FROM months
WINDOW calendar AS (ORDER BY month)
