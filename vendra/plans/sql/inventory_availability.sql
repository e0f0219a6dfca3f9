SELECT product_id,
       CAST(count(*) FILTER (WHERE sold_at IS NULL) AS BIGINT) AS available_quantity,
       CAST(count(*) FILTER (WHERE sold_at IS NOT NULL) AS BIGINT) AS sold_quantity
FROM inventory_items WHERE id IS NOT NULL GROUP BY product_id
