SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 1e6 AS seconds,
       seconds / 3600 AS hours
FROM shop_orders
WHERE order_approved_at IS NOT NULL
