WITH amounts AS ({{order_values}}),
edges AS (
    SELECT round(unnest(quantile_cont((order_gmv * 100)::BIGINT, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])), 3)
               AS cents
    FROM amounts
),
binned AS (SELECT order_gmv, 1 + (SELECT count(*) FROM edges WHERE cents < order_gmv * 100) AS bin FROM amounts)
SELECT bin::INTEGER AS decile, count(*) AS order_count, sum(order_gmv)::DECIMAL(20, 2) AS gmv,
       100 * gmv / nullif(sum(sum(order_gmv)) OVER (), 0) AS share_pct
FROM binned
GROUP BY bin
