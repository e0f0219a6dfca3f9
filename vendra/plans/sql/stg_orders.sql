SELECT order_id, user_id, status, gender, created_at, updated_at, returned_at, shipped_at, delivered_at,
       CAST(num_of_item AS BIGINT) AS num_of_item
FROM shop_orders WHERE order_id IS NOT NULL
