WITH e AS (SELECT * FROM web_events WHERE id IS NOT NULL AND session_id IS NOT NULL),
o AS (
  SELECT session_id, traffic_source, browser FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at NULLS LAST, id) AS rn FROM e) WHERE rn = 1
),
d AS (SELECT session_id, CAST(min(created_at) AS DATE) AS session_date FROM e GROUP BY 1),
carts AS (
  SELECT DISTINCT c.session_id, c.sequence_number AS place FROM e c JOIN e p USING (session_id)
  WHERE c.event_type = 'cart' AND p.event_type = 'product' AND c.sequence_number > p.sequence_number
),
bought AS (SELECT DISTINCT session_id FROM e JOIN carts USING (session_id) WHERE event_type = 'purchase' AND sequence_number > place),
s AS (
  SELECT session_id, bool_or(event_type = 'product') AS product, session_id IN (SELECT session_id FROM carts) AS cart,
         session_id IN (SELECT session_id FROM bought) AS purchase
  FROM e WHERE event_type IN ('product', 'cart', 'purchase') GROUP BY 1
),
g AS (
  SELECT session_date, traffic_source, browser, count(*) AS total_sessions, count(*) FILTER (product) AS product_count,
         count(*) FILTER (cart) AS cart_count, count(*) FILTER (purchase) AS purchase_count
  FROM s JOIN o USING (session_id) JOIN d USING (session_id) GROUP BY 1, 2, 3
)
SELECT *, round(CASE WHEN product_count > 0 THEN 100.0 * cart_count / product_count END, 2) AS view_to_cart_rate,
       round(CASE WHEN cart_count > 0 THEN 100.0 * purchase_count / cart_count END, 2) AS cart_to_purchase_rate,
       round(CASE WHEN product_count > 0 THEN 100.0 * purchase_count / product_count END, 2) AS overall_conversion_rate
FROM g
