SELECT user_id, count(DISTINCT order_id) AS total_orders, CAST(sum(num_of_item) AS BIGINT) AS total_items,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY user_id
