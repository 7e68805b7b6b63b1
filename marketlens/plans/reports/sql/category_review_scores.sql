SELECT product_category_name, count(DISTINCT review_id) AS number_of_reviews,
       avg(review_score) AS average_review_score
FROM order_items
JOIN ({{counted_reviews}}) USING (order_id)
LEFT JOIN products USING (product_id)
GROUP BY product_category_name
HAVING number_of_reviews > 50
