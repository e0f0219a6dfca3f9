SELECT order_id, status, created_at, shipped_at, delivered_at, returned_at FROM shop_orders
WHERE order_id IS NOT NULL AND coalesce(
  shipped_at < created_at OR delivered_at < shipped_at OR returned_at < delivered_at
  OR (status = 'Complete' AND delivered_at IS NULL) OR (status = 'Returned' AND returned_at IS NULL), false)
