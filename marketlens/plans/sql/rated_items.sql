SELECT * FROM ({{sold_items}}) WHERE ratio IS NOT NULL
