WITH entries AS (
    SELECT order_id, order_id AS counted_order, price,
           if(product_category_name_english <> '', product_category_name_english, product_category_name) AS category
    FROM order_items JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, category,
       count(DISTINCT counted_order) AS total_orders_fulfilled, sum(price)::DECIMAL(20, 2) AS total_revenue,
       avg(price) AS average_price, avg(score) AS average_review_score
FROM shop_orders LEFT JOIN entries USING (order_id) LEFT JOIN ({{order_scores}}) USING (order_id)
GROUP BY month, category
