WITH c AS (
  SELECT order_id, user_id, status, gender, created_at, updated_at, returned_at, shipped_at, delivered_at, num_of_item,
         0 AS src, CAST(NULL AS BIGINT) AS change_id FROM shop_orders
  UNION ALL
  SELECT order_id, user_id, status, gender, created_at, updated_at, returned_at, shipped_at, delivered_at, num_of_item,
         1, change_id FROM order_updates
)
SELECT order_id, user_id, status, gender, created_at, updated_at, returned_at, shipped_at, delivered_at, num_of_item FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, src DESC, change_id DESC NULLS LAST) AS rn
  FROM c WHERE updated_at IS NOT NULL AND updated_at <= TIMESTAMP '2025-07-01 00:00:00' AND order_id IS NOT NULL
) WHERE rn = 1
