WITH observations AS (SELECT customer_state AS series, ratio AS x FROM ({{rated_items}}))
SELECT * RENAME (series AS customer_state) FROM ({{densities}})
