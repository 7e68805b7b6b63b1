SELECT coalesce(product_category_name_english, product_category_name, 'unknown') AS category_name,
       sum(price)::DECIMAL(20, 2) AS total_revenue, avg(price) AS average_price
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
GROUP BY category_name
ORDER BY total_revenue DESC NULLS LAST, category_name
LIMIT 10
