SELECT order_id, order_item_id, price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
       product_weight_g::DOUBLE AS product_weight_g, product_length_cm::DOUBLE AS product_length_cm,
       product_height_cm::DOUBLE AS product_height_cm, product_width_cm::DOUBLE AS product_width_cm,
       distance_km, count(*) OVER (PARTITION BY order_id) AS order_item_count,
       product_length_cm::DOUBLE * product_height_cm::DOUBLE * product_width_cm::DOUBLE AS product_volume_cm3,
       seller_handling_days, seller_lat, seller_lng, customer_lat, customer_lng,
       (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_dow,
       month(order_purchase_timestamp)::INTEGER AS purchase_month,
       (seller_state = customer_state)::INTEGER AS same_state, (purchase_month >= 11)::INTEGER AS is_peak_season,
       product_category_name, seller_state, customer_state, delivery_time_days
FROM ({{labelled_shipments}})
