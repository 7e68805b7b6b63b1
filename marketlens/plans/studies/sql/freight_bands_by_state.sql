SELECT customer_state, count(*) FILTER (ratio > 0) AS banded_items,
       count(*) FILTER (ratio > 0 AND ratio <= 0.1) / nullif(banded_items, 0) AS share_0_10,
       count(*) FILTER (ratio > 0.1 AND ratio <= 0.2) / nullif(banded_items, 0) AS share_10_20,
       count(*) FILTER (ratio > 0.2 AND ratio <= 0.3) / nullif(banded_items, 0) AS share_20_30,
       count(*) FILTER (ratio > 0.3 AND ratio <= 0.5) / nullif(banded_items, 0) AS share_30_50,
       count(*) FILTER (ratio > 0.5 AND ratio <= 0.8) / nullif(banded_items, 0) AS share_50_80,
       count(*) FILTER (ratio > 0.8 AND ratio <= 1) / nullif(banded_items, 0) AS share_80_100,
       count(*) FILTER (ratio > 1) / nullif(banded_items, 0) AS share_over_100
FROM ({{rated_items}}) JOIN ({{state_places}}) USING (customer_state)
WHERE place <= 10
GROUP BY customer_state
