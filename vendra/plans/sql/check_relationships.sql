SELECT 'order_id' AS column_name, order_id AS value, count(*) AS n_records FROM order_items i
WHERE id IS NOT NULL AND order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
GROUP BY order_id
UNION ALL
SELECT 'product_id', product_id, count(*) FROM order_items i
WHERE id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
GROUP BY product_id
