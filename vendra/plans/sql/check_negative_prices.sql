SELECT 'order_items' AS source_table, id AS record_id, sale_price AS price_value FROM order_items WHERE id IS NOT NULL AND sale_price < 0
UNION ALL SELECT 'products', id, cost FROM products WHERE id IS NOT NULL AND cost < 0
UNION ALL SELECT 'products', id, retail_price FROM products WHERE id IS NOT NULL AND retail_price < 0
