-- The columns of the export tables with their types and rules.
SELECT table_name, column_name, data_type,
       column_name LIKE '%\_id' ESCAPE '\'
           OR table_name IN ('customers', 'sellers', 'geolocation', 'category_translation', 'order_payments')
           OR column_name IN ('order_status', 'order_purchase_timestamp', 'review_score') AS required,
       CASE WHEN data_type <> 'VARCHAR' THEN NULL
            WHEN column_name LIKE '%\_id' ESCAPE '\' THEN 32
            WHEN column_name LIKE '%city' THEN 60
            WHEN column_name LIKE 'product_category%' OR column_name = 'review_comment_title' THEN 200
            WHEN column_name = 'review_comment_message' THEN 400
            WHEN column_name = 'order_status' THEN 11 END AS max_length,
       table_name || '.' || column_name IN (
           'shop_orders.order_id', 'order_items.order_id', 'order_items.order_item_id', 'order_payments.order_id',
           'order_payments.payment_sequential', 'order_reviews.review_id', 'customers.customer_id',
           'sellers.seller_id', 'products.product_id', 'category_translation.product_category_name',
           'geolocation.geolocation_zip_code_prefix', 'geolocation.geolocation_lat', 'geolocation.geolocation_lng'
       ) AS in_key
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'order_items', 'order_payments', 'order_reviews', 'customers', 'sellers',
                     'products', 'category_translation', 'geolocation')
