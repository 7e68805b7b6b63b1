WITH trend AS (SELECT * FROM ({{monthly_trend}}) WHERE total_orders >= 400)
SELECT number::INTEGER AS month_number,
       earlier.total_orders AS orders_2017, later.total_orders AS orders_2018,
       earlier.gmv AS gmv_2017, later.gmv AS gmv_2018,
       100 * (orders_2018 - orders_2017) / orders_2017 AS orders_yoy_growth,
       100 * (gmv_2018 - gmv_2017) / nullif(gmv_2017, 0) AS gmv_yoy_growth
FROM range(1, 9) AS numbers(number)
LEFT JOIN trend AS earlier ON earlier.month = make_date(2017, number, 1)
LEFT JOIN trend AS later ON later.month = make_date(2018, number, 1)
