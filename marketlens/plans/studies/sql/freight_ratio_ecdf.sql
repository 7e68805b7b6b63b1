SELECT ratio, count(*) AS item_count, (sum(count(*)) OVER (ORDER BY ratio))::BIGINT AS cumulative_count,
       cumulative_count / sum(count(*)) OVER () AS share
FROM ({{rated_items}})
GROUP BY ratio
