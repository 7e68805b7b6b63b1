SELECT *,
       floor((epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INTEGER
           AS seller_handling_days,
       floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INTEGER
           AS delivery_time_days,
       floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INTEGER
           AS promised_days
FROM ({{shipments}})
WHERE COLUMNS(*) IS NOT NULL
