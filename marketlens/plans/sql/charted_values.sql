WITH plain AS (
    SELECT 'ratio' AS name, ratio AS x FROM ({{rated_items}})
    UNION ALL SELECT 'hours', hours FROM ({{approval_waits}})
    UNION ALL SELECT 'value', order_gmv::DOUBLE FROM ({{order_values}})
),
caps AS (SELECT name, quantile_cont(x, 0.99) AS cap FROM plain WHERE name <> 'value' GROUP BY name)
SELECT name || '_capped' AS series, least(x, cap) AS x FROM plain JOIN caps USING (name)
UNION ALL SELECT name || '_log', ln(1 + x) FROM plain WHERE x > -1
