WITH items AS (
    SELECT coalesce(product_category_name, 'unknown') AS series, ratio
    FROM ({{rated_items}}) LEFT JOIN products USING (product_id)
),
kept AS (
    SELECT * FROM items
    WHERE series IN (SELECT series FROM items GROUP BY series ORDER BY count(*) DESC, series LIMIT 10)
),
pooled AS (SELECT quantile_cont(ratio, 0.95) AS cap FROM kept),
observations AS (SELECT series, least(ratio, (SELECT cap FROM pooled)) AS x FROM kept)
SELECT series AS category, (SELECT cap FROM pooled) AS cap, * EXCLUDE (series) FROM ({{boxes}})
