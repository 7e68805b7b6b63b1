SELECT record_id, drop_date, cells['order_id'] AS order_id, cells['customer_id'] AS customer_id,
       cells['order_status'] AS order_status,
       cells['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
       cells['order_approved_at']::TIMESTAMP AS order_approved_at,
       cells['order_delivered_carrier_date']::TIMESTAMP AS order_delivered_carrier_date,
       cells['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
       cells['order_estimated_delivery_date']::TIMESTAMP AS order_estimated_delivery_date,
       malformed, bad_cells::INTEGER AS bad_cells
FROM ({{dropped_rows}})
WHERE table_name = 'shop_orders'
