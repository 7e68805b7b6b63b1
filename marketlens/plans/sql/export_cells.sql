-- Every cell of the export tables as text, nulls included.
SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM category_translation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
