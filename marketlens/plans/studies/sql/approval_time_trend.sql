SELECT month, count(*) AS order_count, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM ({{approval_waits}})
GROUP BY month
