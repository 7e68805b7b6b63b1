SELECT * FROM ({{first_two_orders}}) WHERE second_order_date IS NOT NULL
