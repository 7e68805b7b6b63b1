WITH states AS (
    SELECT customer_state, place, count(ratio) AS item_count, avg(ratio) AS mean_ratio,
           median(ratio) AS median_ratio, stddev_samp(ratio) AS std_ratio,
           min(ratio) AS min_ratio, max(ratio) AS max_ratio,
           avg(freight_value) AS avg_freight, avg(price) AS avg_price,
           100 * count(ratio) / sum(count(ratio)) OVER () AS pct_of_items
    FROM ({{sold_items}}) JOIN ({{state_places}}) USING (customer_state)
    GROUP BY customer_state, place
),
scaled AS (
    SELECT place,
           (mean_ratio - min(mean_ratio) OVER ())
               / nullif(max(mean_ratio) OVER () - min(mean_ratio) OVER (), 0) AS scaled_mean,
           (median_ratio - min(median_ratio) OVER ())
               / nullif(max(median_ratio) OVER () - min(median_ratio) OVER (), 0) AS scaled_median,
           (avg_freight - min(avg_freight) OVER ())
               / nullif(max(avg_freight) OVER () - min(avg_freight) OVER (), 0) AS scaled_freight,
           (avg_price - min(avg_price) OVER ())
               / nullif(max(avg_price) OVER () - min(avg_price) OVER (), 0) AS scaled_price
    FROM states
    WHERE place <= 20
)
SELECT * FROM states LEFT JOIN scaled USING (place)
