WITH items AS ({{rated_items}}),
caps AS (SELECT customer_state, quantile_cont(ratio, 0.99) AS cap FROM items GROUP BY customer_state),
observations AS (SELECT customer_state AS series, least(ratio, cap) AS x FROM items JOIN caps USING (customer_state))
SELECT customer_state, place, cap, boxes.* EXCLUDE (series)
FROM ({{state_places}})
JOIN caps USING (customer_state)
JOIN ({{boxes}}) AS boxes ON series = customer_state
WHERE place <= 15
