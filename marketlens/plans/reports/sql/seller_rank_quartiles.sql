WITH totals AS (
    SELECT seller_id, sum(review_score) / count(*) AS score, sum(price)::DECIMAL(20, 2) AS revenue
    FROM order_items JOIN ({{counted_reviews}}) USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, score AS average_review_score,
       dense_rank() OVER (ORDER BY score DESC) AS review_score_rank,
       ntile(4) OVER (ORDER BY score DESC, seller_id)::INTEGER AS review_score_quartile,
       revenue AS total_revenue,
       dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS total_revenue_rank,
       ntile(4) OVER (ORDER BY revenue DESC NULLS LAST, seller_id)::INTEGER AS total_revenue_quartile
FROM totals
