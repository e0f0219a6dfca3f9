WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL),
k AS (SELECT order_id, count(*) AS versions FROM o GROUP BY 1),
l AS (SELECT order_id, count(*) AS lines FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
r AS (
  SELECT o.*, concat_ws(',',
    CASE WHEN versions > 1 THEN 'unique' END,
    CASE WHEN created_at IS NULL OR num_of_item IS NULL OR (status = 'Returned' AND returned_at IS NULL)
      OR ((delivered_at IS NOT NULL OR status = 'Shipped') AND shipped_at IS NULL)
      OR ((returned_at IS NOT NULL OR status = 'Complete') AND delivered_at IS NULL) THEN 'not_null' END,
    CASE WHEN status NOT IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned') THEN 'accepted_values' END,
    CASE WHEN created_at > TIMESTAMP '2026-01-10' THEN 'future_date' END,
    CASE WHEN num_of_item <> coalesce(lines, 0) THEN 'item_count' END,
    CASE WHEN shipped_at < created_at OR delivered_at < shipped_at OR returned_at < delivered_at
      OR (status = 'Complete' AND delivered_at IS NULL) OR (status = 'Returned' AND returned_at IS NULL) THEN 'status_transition' END
  ) AS broken_rules
  FROM o JOIN k USING (order_id) LEFT JOIN l USING (order_id)
)
SELECT order_id, user_id, status, created_at, updated_at, CAST(num_of_item AS BIGINT) AS num_of_item,
       broken_rules = '' AS accepted, broken_rules
FROM r
