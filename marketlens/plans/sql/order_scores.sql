SELECT order_id, sum(review_score) AS score FROM ({{counted_reviews}}) GROUP BY order_id
