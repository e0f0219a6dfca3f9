SELECT order_id, status AS status_order, 'created' AS status, created_at AS status_at, 1 AS event_seq FROM shop_orders WHERE order_id IS NOT NULL AND created_at IS NOT NULL
UNION ALL SELECT order_id, status, 'shipped', shipped_at, 2 FROM shop_orders WHERE order_id IS NOT NULL AND shipped_at IS NOT NULL
UNION ALL SELECT order_id, status, 'delivered', delivered_at, 3 FROM shop_orders WHERE order_id IS NOT NULL AND delivered_at IS NOT NULL
UNION ALL SELECT order_id, status, 'returned', returned_at, 4 FROM shop_orders WHERE order_id IS NOT NULL AND returned_at IS NOT NULL
