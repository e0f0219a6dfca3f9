WITH e AS (
  SELECT CAST(created_at AS DATE) AS d, traffic_source, browser, session_id, event_type
  FROM web_events WHERE id IS NOT NULL AND event_type IN ('product', 'cart', 'purchase')
), g AS (
  SELECT d AS event_creation_date, traffic_source, browser,
         count(DISTINCT session_id) AS total_sessions,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'product') AS product_count,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM e GROUP BY 1, 2, 3
)
SELECT *, CAST(round(CAST(100.0 * cart_count / nullif(product_count, 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS view_to_cart_rate,
       CAST(round(CAST(100.0 * purchase_count / nullif(cart_count, 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS cart_to_purchase_rate,
       CAST(round(CAST(100.0 * purchase_count / nullif(product_count, 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS overall_conversion_rate
FROM g
