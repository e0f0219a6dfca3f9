SELECT 'stg_orders' AS model, 'status' AS column_name, status AS value, count(*) AS n_records FROM shop_orders
WHERE order_id IS NOT NULL AND status IS NOT NULL AND status NOT IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned') GROUP BY status
UNION ALL SELECT 'stg_events', 'traffic_source', traffic_source, count(*) FROM web_events
WHERE id IS NOT NULL AND traffic_source IS NOT NULL AND traffic_source NOT IN ('Adwords', 'Organic', 'Facebook', 'Email', 'YouTube') GROUP BY traffic_source
UNION ALL SELECT 'stg_events', 'event_type', event_type, count(*) FROM web_events
WHERE id IS NOT NULL AND event_type IS NOT NULL AND event_type NOT IN ('cancel', 'cart', 'department', 'home', 'purchase', 'product') GROUP BY event_type
