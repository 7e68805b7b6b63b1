WITH peak AS (SELECT month, gmv FROM ({{monthly_trend}}) ORDER BY gmv DESC, month LIMIT 1)
SELECT (SELECT month FROM peak) AS peak_month, (SELECT gmv FROM peak) AS peak_gmv,
       (SELECT avg(single::INTEGER) FROM (SELECT count(*) = 1 AS single FROM order_items GROUP BY order_id))
           AS single_item_share,
       (SELECT avg(ratio) FROM ({{rated_items}})) AS mean_freight_ratio,
       (SELECT avg(hours) FROM ({{approval_waits}})) AS mean_approval_hours,
       100 * (SELECT coalesce(sum(gmv_top), 0) FROM ({{top_order_categories}}))
           / (SELECT nullif(sum(order_gmv), 0) FROM ({{order_values}})) AS top_tenth_gmv_pct
