WITH u AS (
  SELECT product_distribution_center_id AS distribution_center_id, cost, product_retail_price,
         date_diff('day', CAST(created_at AS DATE), DATE '2026-01-01') AS age
  FROM inventory_items WHERE id IS NOT NULL AND sold_at IS NULL
)
SELECT distribution_center_id,
       CASE WHEN age IS NULL THEN NULL WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '>365' END AS age_bucket,
       count(*) AS units, sum(cost) AS stock_cost, sum(product_retail_price) AS retail_value
FROM u GROUP BY 1, 2
