SELECT 'stg_users' AS model, 'user_id' AS column_name, id AS key_value, count(*) AS occurrences FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_distribution_centers', 'distribution_center_id', id, count(*) FROM distribution_centers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_products', 'product_id', id, count(*) FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_inventory_items', 'inventory_item_id', id, count(*) FROM inventory_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_events', 'event_id', id, count(*) FROM web_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_order_items', 'order_item_id', id, count(*) FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_orders', 'order_id', order_id, count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
