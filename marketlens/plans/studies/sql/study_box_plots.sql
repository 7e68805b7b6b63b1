WITH observations AS (SELECT * FROM ({{charted_values}}) WHERE series LIKE '%capped')
SELECT * RENAME (series AS measure, item_count AS value_count) FROM ({{boxes}})
