WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
active AS (
  SELECT DISTINCT 'v' AS kind, user_id, CAST(created_at AS DATE) AS seen FROM web_events
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
  UNION
  SELECT DISTINCT 'b', user_id, CAST(created_at AS DATE) FROM shop_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
)
SELECT day,
  count(DISTINCT user_id) FILTER (WHERE kind = 'v' AND seen = day) AS visitors_1d,
  count(DISTINCT user_id) FILTER (WHERE kind = 'v' AND seen > day - 7) AS visitors_7d,
  count(DISTINCT user_id) FILTER (WHERE kind = 'v') AS visitors_30d,
  count(DISTINCT user_id) FILTER (WHERE kind = 'b' AND seen = day) AS buyers_1d,
  count(DISTINCT user_id) FILTER (WHERE kind = 'b' AND seen > day - 7) AS buyers_7d,
  count(DISTINCT user_id) FILTER (WHERE kind = 'b') AS buyers_30d
FROM days LEFT JOIN active ON seen BETWEEN day - 29 AND day
GROUP BY day
