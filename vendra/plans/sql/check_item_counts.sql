WITH c AS (SELECT order_id, count(*) AS n FROM order_items WHERE id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, CAST(o.num_of_item AS BIGINT) AS declared_item_count, coalesce(c.n, 0) AS actual_item_count,
       CAST(o.num_of_item - coalesce(c.n, 0) AS BIGINT) AS discrepancy
FROM shop_orders o LEFT JOIN c ON c.order_id = o.order_id
WHERE o.order_id IS NOT NULL AND o.num_of_item IS NOT NULL AND o.num_of_item <> coalesce(c.n, 0)
