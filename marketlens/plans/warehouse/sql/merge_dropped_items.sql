WITH firsts AS (
    SELECT cells['order_id'] AS order_id, cells['order_item_id']::INTEGER AS order_item_id,
           cells['product_id'] AS product_id, cells['seller_id'] AS seller_id,
           cells['shipping_limit_date']::TIMESTAMP AS shipping_limit_date,
           cells['price']::DECIMAL(10, 2) AS price, cells['freight_value']::DECIMAL(10, 2) AS freight_value,
           record_id
    FROM ({{dropped_rows}})
    WHERE table_name = 'order_items' AND valid
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY drop_date, record_id) = 1
)
SELECT * FROM firsts ANTI JOIN order_items USING (order_id, order_item_id)
