SELECT count(*) AS row_count, avg(miss) AS mean_error, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(delivery_time_days), 0) AS r2,
       100 * avg((abs(miss) <= 2)::INTEGER) AS within_2, 100 * avg((abs(miss) <= 3)::INTEGER) AS within_3,
       100 * avg((abs(miss) <= 5)::INTEGER) AS within_5
FROM (SELECT delivery_time_days, (delivery_time_days - promised_days)::BIGINT AS miss FROM ({{labelled_shipments}}))
