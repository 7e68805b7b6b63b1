SELECT count(*) AS seller_orders, avg(delay)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_delay_days
FROM ({{seller_delays}})
