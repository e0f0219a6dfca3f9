SELECT 'orders' AS source_table, order_id AS record_id, created_at AS timestamp_value FROM shop_orders
WHERE order_id IS NOT NULL AND created_at > TIMESTAMP '2026-01-10 00:00:00'
UNION ALL SELECT 'order_items', id, created_at FROM order_items WHERE id IS NOT NULL AND created_at > TIMESTAMP '2026-01-10 00:00:00'
UNION ALL SELECT 'users', id, created_at FROM shop_users WHERE id IS NOT NULL AND created_at > TIMESTAMP '2026-01-10 00:00:00'
