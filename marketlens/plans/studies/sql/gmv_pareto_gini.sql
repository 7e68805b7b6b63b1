WITH ranked AS (
    SELECT order_gmv, order_gmv::DOUBLE AS x, count(*) OVER () AS n, sum(order_gmv) OVER () AS total,
           row_number() OVER largest_first AS place, sum(order_gmv) OVER largest_first AS held
    FROM ({{order_values}})
    WINDOW largest_first AS (ORDER BY order_gmv DESC, order_id)
)
SELECT count(*) AS order_count, coalesce(sum(order_gmv), 0)::DECIMAL(20, 2) AS total_gmv,
       avg(x) AS mean_gmv, median(x) AS median_gmv,
       min(100 * place / n) FILTER (total > 0 AND held >= 0.8 * total) AS pct_orders_for_80,
       if(total_gmv > 0, 2 * sum((n + 1 - place) * x) / (count(*) * total_gmv) - (count(*) + 1) / count(*), NULL)
           AS gini,
       if(min(x) < max(x), skewness(x), NULL) AS skewness,
       if(min(x) < max(x), kurtosis(x), NULL) AS kurtosis
FROM ranked
