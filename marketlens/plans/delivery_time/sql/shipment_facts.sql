SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, product_category_name, seller_state,
       customer_state, seller_lat, seller_lng, customer_lat, customer_lng, distance_km
FROM ({{shipments}})
