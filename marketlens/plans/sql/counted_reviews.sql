SELECT * FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY order_id, review_score) = 1
