WITH top_orders AS (
    SELECT order_id FROM ({{order_values}})
    QUALIFY row_number() OVER (ORDER BY order_gmv DESC, order_id) <= count(*) OVER () // 10
),
items AS (
    SELECT coalesce(product_category_name_english, 'unknown') AS category,
           coalesce(price + freight_value, 0) AS amount,
           order_id IN (SELECT order_id FROM top_orders) AS in_top
    FROM order_items
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
)
SELECT category, (sum(amount) FILTER (in_top))::DECIMAL(20, 2) AS gmv_top, sum(amount)::DECIMAL(20, 2) AS gmv_all
FROM items
GROUP BY category
HAVING bool_or(in_top)
