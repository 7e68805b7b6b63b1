SELECT order_id,
       array_to_string(list_sort(list(DISTINCT payment_type)), ', ') AS payment_types,
       string_agg(payment_type, ', ' ORDER BY payment_sequential) AS payment_sequence,
       count(*) AS payment_count,
       sum(payment_value)::DECIMAL(20, 2) AS total_payment_value,
       max(payment_installments) AS maximum_installment_count,
       count(*) OVER () AS total_orders
FROM order_payments
GROUP BY order_id
HAVING min(payment_type) <> max(payment_type)
