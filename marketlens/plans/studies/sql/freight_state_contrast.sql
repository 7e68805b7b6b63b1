WITH observations AS (SELECT customer_state AS series, ratio AS x FROM ({{rated_items}})),
places AS ({{state_places}})
SELECT customer_state, if(place <= 5, 'Top 5 (High Ratio)', 'Bottom 5 (Low Ratio)') AS state_group,
       boxes.* EXCLUDE (series)
FROM places JOIN ({{boxes}}) AS boxes ON series = customer_state
WHERE place <= 5 OR place > (SELECT count(*) FROM places) - 5
