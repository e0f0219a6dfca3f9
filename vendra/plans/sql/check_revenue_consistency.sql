WITH fo AS (WITH e AS (
  SELECT i.id AS order_item_id, i.order_id, i.status, i.sale_price, u.cost AS inventory_cost
  FROM order_items i LEFT JOIN inventory_items u ON u.id = i.inventory_item_id WHERE i.id IS NOT NULL
), t AS (
  SELECT order_id, count(DISTINCT order_item_id) AS total_items, sum(sale_price) AS total_sale_amount,
         sum(inventory_cost) AS total_cost_amount, sum(sale_price - inventory_cost) AS total_profit_amount,
         avg(sale_price) AS avg_item_price,
         CAST(count(*) FILTER (WHERE status = 'Returned') AS BIGINT) AS returned_items_count,
         CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled_items_count,
         CAST(count(*) FILTER (WHERE status = 'Complete') AS BIGINT) AS completed_items_count
  FROM e GROUP BY order_id
)
SELECT o.order_id, o.user_id, o.status AS order_status, o.gender AS customer_gender,
       CAST(o.num_of_item AS BIGINT) AS order_line_items, o.created_at AS order_created_at,
       o.updated_at AS order_updated_at, o.shipped_at AS order_shipped_at, o.delivered_at AS order_delivered_at,
       o.returned_at AS order_returned_at, CAST(o.created_at AS DATE) AS order_date,
       CAST(o.shipped_at AS DATE) AS shipped_date, CAST(o.delivered_at AS DATE) AS delivered_date,
       t.total_items, t.total_sale_amount, t.total_cost_amount, t.total_profit_amount,
       CAST(round(CAST(100.0 * t.total_profit_amount / nullif(t.total_sale_amount, 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS profit_margin_pct,
       t.avg_item_price, t.returned_items_count, t.cancelled_items_count, t.completed_items_count,
       CAST(round(CAST(date_sub('second', o.created_at, o.shipped_at) / 3600.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS hours_to_ship,
       CAST(round(CAST(date_sub('second', o.shipped_at, o.delivered_at) / 3600.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS hours_in_transit,
       CAST(round(CAST(date_sub('second', o.created_at, o.delivered_at) / 3600.0 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS hours_to_deliver,
       coalesce(o.status = 'Returned', false) AS is_returned, coalesce(o.status = 'Cancelled', false) AS is_cancelled,
       coalesce(o.status = 'Complete', false) AS is_completed, coalesce(t.returned_items_count > 0, false) AS has_returned_items
FROM shop_orders o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.order_id IS NOT NULL),
s AS (SELECT order_id, sum(sale_price) AS sales_total_revenue FROM order_items WHERE id IS NOT NULL GROUP BY order_id)
SELECT fo.order_id, s.sales_total_revenue, fo.total_sale_amount, abs(s.sales_total_revenue - fo.total_sale_amount) AS revenue_diff
FROM fo JOIN s ON s.order_id = fo.order_id WHERE abs(s.sales_total_revenue - fo.total_sale_amount) > 0.01
