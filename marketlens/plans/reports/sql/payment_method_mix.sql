SELECT payment_type, count(*) AS payment_type_count, sum(payment_value)::DECIMAL(20, 2) AS total_value,
       avg(payment_installments)::DECIMAL(28, 10)::DECIMAL(18, 2) AS average_number_of_installments
FROM order_payments
GROUP BY payment_type
