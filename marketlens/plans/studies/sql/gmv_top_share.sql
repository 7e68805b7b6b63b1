WITH ranked AS (
    SELECT order_gmv, row_number() OVER (ORDER BY order_gmv DESC) AS place, count(*) OVER () AS n
    FROM ({{order_values}})
)
SELECT top_pct, count(place) AS order_count, coalesce(sum(order_gmv), 0)::DECIMAL(20, 2) AS gmv,
       100 * gmv / nullif((SELECT sum(order_gmv) FROM ranked), 0) AS share_pct
FROM (SELECT unnest([1, 5, 10, 20, 30, 50]) AS top_pct)
LEFT JOIN ranked ON place <= n * top_pct // 100
GROUP BY top_pct
