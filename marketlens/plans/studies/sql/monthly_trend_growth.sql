WITH trend AS ({{monthly_trend}}),
rates AS (
    SELECT month,
           100 * (total_orders / nullif(lag(total_orders) OVER calendar, 0) - 1) AS orders_growth,
           100 * (gmv / nullif(lag(gmv) OVER calendar, 0) - 1) AS gmv_growth,
           100 * (total_price / nullif(lag(total_price) OVER calendar, 0) - 1) AS price_growth,
           100 * (total_freight_value / nullif(lag(total_freight_value) OVER calendar, 0) - 1) AS freight_growth
    FROM trend
    WHERE total_orders >= 400
    WINDOW calendar AS (ORDER BY month)
)
SELECT trend.*, month = (SELECT month FROM trend ORDER BY gmv DESC, month LIMIT 1) AS is_peak,
       rates.* EXCLUDE (month)
FROM trend LEFT JOIN rates USING (month)
