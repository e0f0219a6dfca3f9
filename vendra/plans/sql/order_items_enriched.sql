SELECT i.id AS order_item_id, i.order_id, i.user_id, i.product_id, i.inventory_item_id,
       i.status AS order_item_status, i.created_at AS order_item_created_at, i.updated_at AS order_item_updated_at,
       i.shipped_at AS order_item_shipped_at, i.delivered_at AS order_item_delivered_at,
       i.returned_at AS order_item_returned_at, i.sale_price, u.cost AS inventory_cost,
       u.created_at AS inventory_created_at, u.sold_at AS inventory_sold_at, u.product_distribution_center_id
FROM order_items i LEFT JOIN inventory_items u ON u.id = i.inventory_item_id
WHERE i.id IS NOT NULL
