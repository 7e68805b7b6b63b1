-- The KPIs of every date, over tables named all_orders, all_payments and all_customers.
WITH purchases AS (SELECT order_id, customer_id, order_purchase_timestamp::DATE AS kpi_date FROM all_orders),
calendar AS (
    SELECT unnest(generate_series(min(kpi_date), max(kpi_date), INTERVAL 1 DAY))::DATE AS kpi_date FROM purchases
),
paid AS (
    SELECT kpi_date, count(DISTINCT order_id) AS orders, sum(payment_value) AS amount
    FROM purchases JOIN all_payments USING (order_id)
    GROUP BY kpi_date
),
first_purchases AS (
    SELECT min(kpi_date) AS kpi_date FROM purchases JOIN all_customers USING (customer_id) GROUP BY customer_unique_id
),
newcomers AS (SELECT kpi_date, count(*) AS people FROM first_purchases GROUP BY kpi_date)
SELECT kpi_date, coalesce(orders, 0) AS total_orders, coalesce(amount, 0)::DECIMAL(20, 2) AS gmv,
       coalesce(people, 0) AS new_customers
FROM calendar LEFT JOIN paid USING (kpi_date) LEFT JOIN newcomers USING (kpi_date)
