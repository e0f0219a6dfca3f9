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
cu AS (
  SELECT user_id, CAST(date_trunc('month', min(order_created_at)) AS DATE) AS cohort_month
  FROM fo WHERE NOT is_cancelled GROUP BY user_id
), size AS (
  SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM cu
  WHERE user_id IS NOT NULL AND cohort_month IS NOT NULL GROUP BY 1
), act AS (
  SELECT user_id, CAST(date_trunc('month', order_created_at) AS DATE) AS activity_month,
         sum(total_sale_amount) AS revenue, count(DISTINCT order_id) AS orders
  FROM fo WHERE NOT is_cancelled AND user_id IS NOT NULL AND order_created_at IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT cu.cohort_month, a.activity_month, count(DISTINCT a.user_id) AS retained_users,
         coalesce(sum(a.revenue), 0) AS rev, CAST(sum(a.orders) AS BIGINT) AS total_orders
  FROM cu JOIN act a ON a.user_id = cu.user_id AND a.activity_month >= cu.cohort_month
  WHERE cu.cohort_month IS NOT NULL GROUP BY 1, 2
)
SELECT j.cohort_month, strftime(j.cohort_month, '%Y-%m') AS cohort_label, CAST(year(j.cohort_month) AS BIGINT) AS cohort_year,
       CAST(month(j.cohort_month) AS BIGINT) AS cohort_month_num, j.activity_month,
       CAST((year(j.activity_month) - year(j.cohort_month)) * 12 + month(j.activity_month) - month(j.cohort_month) AS BIGINT) AS period_number,
       s.cohort_size, j.retained_users,
       CAST(round(CAST(100.0 * j.retained_users / s.cohort_size AS DECIMAL(38, 9)), 2) AS DOUBLE) AS retention_rate_pct,
       CAST(round(CAST(j.rev AS DECIMAL(38, 9)), 2) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(j.rev / j.retained_users AS DECIMAL(38, 9)), 2) AS DOUBLE) AS revenue_per_retained_user,
       CAST(round(CAST(j.rev / s.cohort_size AS DECIMAL(38, 9)), 2) AS DOUBLE) AS revenue_per_cohort_user,
       j.total_orders,
       CAST(round(CAST(j.total_orders / j.retained_users AS DECIMAL(38, 9)), 2) AS DOUBLE) AS orders_per_retained_user
FROM j JOIN size s ON s.cohort_month = j.cohort_month
