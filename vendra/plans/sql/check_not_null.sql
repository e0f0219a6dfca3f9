WITH v AS (
  SELECT 'stg_products' AS model, 'cost' AS column_name, id AS record_id FROM products WHERE id IS NOT NULL AND cost IS NULL
  UNION ALL SELECT 'stg_inventory_items', 'product_id', id FROM inventory_items WHERE id IS NOT NULL AND product_id IS NULL
  UNION ALL SELECT 'stg_events', 'sequence_number', id FROM web_events WHERE id IS NOT NULL AND sequence_number IS NULL
  UNION ALL SELECT 'stg_events', 'session_id', id FROM web_events WHERE id IS NOT NULL AND session_id IS NULL
  UNION ALL SELECT 'stg_order_items', 'order_id', id FROM order_items WHERE id IS NOT NULL AND order_id IS NULL
  UNION ALL SELECT 'stg_order_items', 'user_id', id FROM order_items WHERE id IS NOT NULL AND user_id IS NULL
  UNION ALL SELECT 'stg_order_items', 'product_id', id FROM order_items WHERE id IS NOT NULL AND product_id IS NULL
  UNION ALL SELECT 'stg_orders', 'created_at', order_id FROM shop_orders WHERE order_id IS NOT NULL AND created_at IS NULL
  UNION ALL SELECT 'stg_orders', 'num_of_item', order_id FROM shop_orders WHERE order_id IS NOT NULL AND num_of_item IS NULL
  UNION ALL SELECT 'stg_orders', 'returned_at', order_id FROM shop_orders WHERE order_id IS NOT NULL AND status = 'Returned' AND returned_at IS NULL
  UNION ALL SELECT 'stg_orders', 'shipped_at', order_id FROM shop_orders WHERE order_id IS NOT NULL AND (delivered_at IS NOT NULL OR status = 'Shipped') AND shipped_at IS NULL
  UNION ALL SELECT 'stg_orders', 'delivered_at', order_id FROM shop_orders WHERE order_id IS NOT NULL AND (returned_at IS NOT NULL OR status = 'Complete') AND delivered_at IS NULL
)
SELECT model, column_name, record_id, count(*) AS violations FROM v GROUP BY 1, 2, 3
