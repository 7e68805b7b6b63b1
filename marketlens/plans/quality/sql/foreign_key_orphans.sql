WITH links(child_table, child_column, parent_table) AS (
    VALUES ('shop_orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'shop_orders'),
           ('order_payments', 'order_id', 'shop_orders'), ('order_reviews', 'order_id', 'shop_orders'),
           ('order_items', 'product_id', 'products'), ('order_items', 'seller_id', 'sellers')
),
cells AS ({{export_cells}})
SELECT child_table, child_column, parent_table, count(child.cell) AS child_rows,
       count(child.cell) FILTER (parent.cell IS NULL) AS orphan_rows,
       count(DISTINCT child.cell) FILTER (parent.cell IS NULL) AS missing_keys,
       min(child.cell) FILTER (parent.cell IS NULL) AS first_missing_key
FROM links
LEFT JOIN cells AS child ON child.table_name = child_table AND child.column_name = child_column
LEFT JOIN cells AS parent
    ON parent.table_name = parent_table AND parent.column_name = child_column AND parent.cell = child.cell
GROUP BY ALL
