SELECT seller_id, count(*) AS delivered_orders,
       avg(delay)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_delay_days,
       quantile_cont(delay, 0.5) AS median_delay_days,
       quantile_cont(delay, 0.9) AS p90_delay_days,
       quantile_cont(delay, 0.95) AS p95_delay_days
FROM ({{seller_delays}})
GROUP BY seller_id
HAVING delivered_orders >= 20
