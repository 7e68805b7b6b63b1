SELECT count(*) AS item_count, avg(ratio) AS mean, stddev_samp(ratio) AS std,
       min(ratio) AS min_value, max(ratio) AS max_value,
       quantile_cont(ratio, 0.01) AS p1, quantile_cont(ratio, 0.05) AS p5, quantile_cont(ratio, 0.10) AS p10,
       quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.50) AS p50, quantile_cont(ratio, 0.75) AS p75,
       quantile_cont(ratio, 0.90) AS p90, quantile_cont(ratio, 0.95) AS p95, quantile_cont(ratio, 0.99) AS p99,
       if(min_value < max_value, skewness(ratio), NULL) AS skewness,
       count(*) FILTER (freight_value = 0) AS free_items,
       coalesce(avg(ratio) FILTER (freight_value = 0), 0) AS mean_free,
       coalesce(avg(ratio) FILTER (freight_value <> 0), 0) AS mean_paid
FROM ({{rated_items}})
