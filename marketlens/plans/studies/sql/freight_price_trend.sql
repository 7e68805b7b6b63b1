SELECT count(*) AS item_count,
       if(min(price) < max(price), regr_slope(freight_value, price), NULL) AS slope,
       if(min(price) < max(price), regr_intercept(freight_value, price), NULL) AS intercept
FROM ({{sold_items}})
WHERE price IS NOT NULL AND freight_value IS NOT NULL
