SELECT date_trunc('month', first_order_date)::DATE AS cohort_month, count(*) AS customers,
       count(*) FILTER (days_between_orders <= 90) AS repeaters, 100 * repeaters / count(*) AS repeat_pct
FROM ({{first_two_orders}})
GROUP BY cohort_month
