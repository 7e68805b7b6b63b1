SELECT customer_state, row_number() OVER (ORDER BY round(avg(ratio), 12) DESC, customer_state)::INTEGER AS place
FROM ({{rated_items}})
GROUP BY customer_state
