SELECT customer_state, count(DISTINCT customer_unique_id) AS number_of_customers,
       count(DISTINCT customer_city) AS number_of_distinct_cities
FROM customers
GROUP BY customer_state
