SELECT CASE WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'North'
            WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Northeast'
            WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Central-West'
            WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'South'
            WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Southeast'
            ELSE 'unknown' END AS region,
       count(*) AS item_count, count(DISTINCT customer_state) AS state_count, avg(ratio) AS mean_ratio
FROM ({{rated_items}})
GROUP BY ALL
