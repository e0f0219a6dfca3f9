SELECT * FROM shop_orders WHERE status IN ('Processing', 'Shipped', 'Complete')
ORDER BY created_at ASC NULLS LAST, order_id ASC LIMIT 1000
