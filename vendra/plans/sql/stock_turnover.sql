WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
held AS (
  SELECT u.product_id, date_trunc('month', d) AS month, count(*) AS unit_days
  FROM inventory_items u JOIN days
    ON d >= CAST(u.created_at AS DATE) AND (u.sold_at IS NULL OR d < CAST(u.sold_at AS DATE))
  WHERE u.id IS NOT NULL AND u.product_id IS NOT NULL GROUP BY 1, 2
),
sold AS (
  SELECT product_id, date_trunc('month', created_at) AS month, count(DISTINCT id) AS units_sold
  FROM order_items WHERE id IS NOT NULL AND product_id IS NOT NULL
    AND created_at >= TIMESTAMP '2019-01-01' AND created_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
),
j AS (
  SELECT product_id, CAST(month AS DATE) AS month, coalesce(units_sold, 0) AS units_sold,
         coalesce(unit_days, 0) / day(last_day(month)) AS avg_units_in_stock
  FROM held FULL JOIN sold USING (product_id, month)
)
SELECT product_id, month, units_sold, avg_units_in_stock,
       CASE WHEN avg_units_in_stock > 0 THEN units_sold / avg_units_in_stock END AS turnover
FROM j
