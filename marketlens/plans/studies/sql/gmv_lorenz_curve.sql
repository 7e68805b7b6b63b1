SELECT order_id, order_gmv, row_number() OVER largest_first AS place,
       (sum(order_gmv) OVER largest_first)::DECIMAL(20, 2) AS cumulative_gmv,
       100 * place / count(*) OVER () AS order_pct,
       100 * cumulative_gmv / nullif(sum(order_gmv) OVER (), 0) AS cumulative_pct
FROM ({{order_values}})
WINDOW largest_first AS (ORDER BY order_gmv DESC, order_id)
