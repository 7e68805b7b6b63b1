WITH bought AS (
    SELECT order_id, product_id, product_category_name FROM order_items LEFT JOIN products USING (product_id)
)
SELECT one.product_id AS product_1, one.product_category_name AS product_1_name,
       other.product_id AS product_2, other.product_category_name AS product_2_name,
       count(*) AS times_together
FROM bought AS one JOIN bought AS other USING (order_id)
WHERE one.product_id < other.product_id
GROUP BY ALL
