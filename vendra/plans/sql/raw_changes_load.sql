WITH stored AS (
  SELECT 'users' AS t, id, max(updated_at) AS at FROM shop_users GROUP BY id
  UNION ALL SELECT 'products', id, max(updated_at) FROM products GROUP BY id
  UNION ALL SELECT 'orders', order_id, max(updated_at) FROM shop_orders GROUP BY order_id
),
offered AS (
  SELECT 'users' AS t, id, max(updated_at) AS at FROM user_updates GROUP BY id
  UNION ALL SELECT 'products', id, max(updated_at) FROM product_updates GROUP BY id
  UNION ALL SELECT 'orders', order_id, max(updated_at) FROM order_updates GROUP BY order_id
)
SELECT t AS table_name, o.id AS record_id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       s.at AS old_updated_at, o.at AS new_updated_at
FROM offered o LEFT JOIN stored s USING (t, id)
WHERE o.id IS NOT NULL AND (s.id IS NULL OR o.at > s.at OR (s.at IS NULL AND o.at IS NOT NULL))
