WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC, created_at DESC, shipped_at DESC, delivered_at DESC, returned_at DESC) AS rn
    FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1
)
SELECT i.id, i.order_id, i.user_id, i.product_id, i.inventory_item_id,
       CASE WHEN c.order_id IS NULL THEN i.status ELSE c.status END AS status,
       CASE WHEN c.order_id IS NULL THEN i.created_at ELSE c.created_at END AS created_at,
       CASE WHEN c.order_id IS NULL THEN i.updated_at ELSE c.updated_at END AS updated_at,
       CASE WHEN c.order_id IS NULL THEN i.shipped_at ELSE c.shipped_at END AS shipped_at,
       CASE WHEN c.order_id IS NULL THEN i.delivered_at ELSE c.delivered_at END AS delivered_at,
       CASE WHEN c.order_id IS NULL THEN i.returned_at ELSE c.returned_at END AS returned_at,
       i.sale_price
FROM order_items i LEFT JOIN cur c ON c.order_id = i.order_id
