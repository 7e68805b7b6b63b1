SELECT basket_type, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS proportion
FROM (SELECT if(count(*) > 1, 'Multi Item', 'Single Item') AS basket_type FROM order_items GROUP BY order_id)
GROUP BY basket_type
