SELECT count(*) AS order_count, avg(hours) AS mean_hours, mean_hours / 24 AS mean_days,
       mean_hours * 60 AS mean_minutes, stddev_samp(hours) AS std, min(hours) AS min_value, max(hours) AS max_value,
       quantile_cont(hours, 0.05) AS p5, quantile_cont(hours, 0.10) AS p10, quantile_cont(hours, 0.25) AS p25,
       quantile_cont(hours, 0.50) AS p50, quantile_cont(hours, 0.75) AS p75, quantile_cont(hours, 0.90) AS p90,
       quantile_cont(hours, 0.95) AS p95, quantile_cont(hours, 0.99) AS p99,
       if(min_value < max_value, skewness(hours), NULL) AS skewness,
       if(min_value < max_value, kurtosis(hours), NULL) AS kurtosis
FROM ({{approval_waits}})
