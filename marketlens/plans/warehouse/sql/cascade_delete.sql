WITH gone_orders AS (
    SELECT order_id FROM shop_orders
    WHERE order_id IN (SELECT row_key FROM removal_requests WHERE table_name = 'shop_orders')
),
gone_products AS (
    SELECT product_id FROM products
    WHERE product_id IN (SELECT row_key FROM removal_requests WHERE table_name = 'products')
),
gone_sellers AS (
    SELECT seller_id FROM sellers WHERE seller_id IN (SELECT row_key FROM removal_requests WHERE table_name = 'sellers')
),
requested_customers AS (
    SELECT customer_id IN (SELECT customer_id FROM shop_orders ANTI JOIN gone_orders USING (order_id)) AS blocked
    FROM customers
    WHERE customer_id IN (SELECT row_key FROM removal_requests WHERE table_name = 'customers')
),
counts(table_name, rows_before, rows_removed) AS (
    SELECT 'shop_orders', count(*), (SELECT count(*) FROM gone_orders) FROM shop_orders
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM gone_products) FROM products
    UNION ALL SELECT 'sellers', count(*), (SELECT count(*) FROM gone_sellers) FROM sellers
    UNION ALL SELECT 'customers', count(*), (SELECT count(*) FROM requested_customers WHERE NOT blocked) FROM customers
    UNION ALL SELECT 'order_payments', count(*), count(*) FILTER (order_id IN (FROM gone_orders)) FROM order_payments
    UNION ALL SELECT 'order_reviews', count(*), count(*) FILTER (order_id IN (FROM gone_orders)) FROM order_reviews
    UNION ALL SELECT 'order_items', count(*),
                     count(*) FILTER (order_id IN (FROM gone_orders) OR product_id IN (FROM gone_products)
                                      OR seller_id IN (FROM gone_sellers))
              FROM order_items
)
SELECT *, rows_before - rows_removed AS rows_after,
       if(table_name = 'customers', (SELECT count(*) FROM requested_customers WHERE blocked), 0) AS rows_blocked
FROM counts
