-- Delivered orders with every column of their items, products, sellers and customers, and both locations.
WITH centroids AS ({{zip_centroids}}),
zips AS (
    SELECT written, regexp_replace(written, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g') AS bare
    FROM (SELECT seller_zip_code_prefix AS written FROM sellers UNION SELECT customer_zip_code_prefix FROM customers)
),
places AS (
    SELECT written, lat, lng FROM zips JOIN centroids ON zip_prefix = if(length(bare) < 5, lpad(bare, 5, '0'), bare)
),
joined AS (
    SELECT * EXCLUDE (written, lat, lng), origin.lat AS seller_lat, origin.lng AS seller_lng,
           destination.lat AS customer_lat, destination.lng AS customer_lng
    FROM shop_orders
    LEFT JOIN order_items USING (order_id)
    LEFT JOIN (SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name) FROM products)
        USING (product_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN places AS origin ON origin.written = seller_zip_code_prefix
    LEFT JOIN places AS destination ON destination.written = customer_zip_code_prefix
    WHERE order_status = 'delivered'
)
SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(customer_lat - seller_lat) / 2), 2)
                               + cos(radians(seller_lat)) * cos(radians(customer_lat))
                                 * pow(sin(radians(customer_lng - seller_lng) / 2), 2))) AS distance_km
FROM joined
