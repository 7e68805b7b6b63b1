SELECT DISTINCT order_id, seller_id,
       greatest(coalesce(round((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
                               / 86400e6), 0), 0)::BIGINT AS delay
FROM order_items JOIN shop_orders USING (order_id)
WHERE order_status = 'delivered'
