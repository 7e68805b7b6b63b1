SELECT order_id, order_item_id, customer_state, ratio,
       quantile_cont(ratio, 0.99) OVER (PARTITION BY customer_state) AS cap, least(ratio, cap) AS capped_ratio
FROM ({{rated_items}})
