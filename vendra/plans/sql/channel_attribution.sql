WITH lines AS (
    SELECT order_id, sum(sale_price) AS revenue FROM order_items WHERE id IS NOT NULL GROUP BY ALL
), orders AS (
    SELECT DISTINCT order_id, user_id, created_at AS ordered_at FROM shop_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND coalesce(status, '') <> 'Cancelled'
), priced AS (
    SELECT o.*, coalesce(revenue, 0) AS revenue FROM orders o LEFT JOIN lines USING (order_id)
), sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(created_at) AS started_at,
           arg_min(coalesce(traffic_source, '-'), (created_at IS NULL, created_at, id)) AS source
    FROM web_events WHERE session_id IS NOT NULL AND id IS NOT NULL GROUP BY session_id
), touch AS (
    SELECT p.*, session_id, nullif(source, '-') AS source,
           count(session_id) OVER o AS n,
           row_number() OVER (o ORDER BY started_at, session_id) AS k
    FROM priced p LEFT JOIN sessions s ON s.user_id = p.user_id AND s.started_at BETWEEN p.ordered_at - INTERVAL 30 DAY AND p.ordered_at
    WINDOW o AS (PARTITION BY p.order_id, p.user_id, p.ordered_at)
)
SELECT date_trunc('month', ordered_at)::DATE AS order_month, source AS traffic_source,
       sum(CASE WHEN k = 1 THEN revenue ELSE 0 END) AS first_touch_revenue,
       sum(CASE WHEN k = greatest(n, 1) THEN revenue ELSE 0 END) AS last_touch_revenue,
       sum(revenue / greatest(n, 1)) AS linear_revenue,
       count(*) FILTER (k = greatest(n, 1)) AS last_touch_orders
FROM touch GROUP BY ALL
