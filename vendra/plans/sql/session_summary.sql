WITH e AS (SELECT * FROM web_events WHERE id IS NOT NULL AND session_id IS NOT NULL),
first_ev AS (
  SELECT session_id, traffic_source, browser FROM (
    SELECT session_id, traffic_source, browser,
           row_number() OVER (PARTITION BY session_id ORDER BY created_at NULLS LAST, id) AS rn FROM e) WHERE rn = 1
)
SELECT g.session_id, g.user_id, g.started_at, g.ended_at,
       date_sub('second', g.started_at, g.ended_at) AS duration_seconds, g.event_count,
       f.traffic_source, f.browser, g.reached_product, g.reached_cart, g.reached_purchase,
       CAST(g.started_at AS DATE) <> CAST(g.ended_at AS DATE) AS crosses_midnight
FROM (
  SELECT session_id, min(user_id) AS user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
         count(DISTINCT id) AS event_count,
         coalesce(bool_or(event_type = 'product'), false) AS reached_product,
         coalesce(bool_or(event_type = 'cart'), false) AS reached_cart,
         coalesce(bool_or(event_type = 'purchase'), false) AS reached_purchase
  FROM e GROUP BY session_id
) g JOIN first_ev f USING (session_id)
