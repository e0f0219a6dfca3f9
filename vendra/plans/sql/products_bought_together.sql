WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM l GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS n FROM l),
c AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT c.product_a, c.product_b, c.orders_together, a.n AS orders_a, b.n AS orders_b,
       c.orders_together / a.n AS confidence_a_to_b, c.orders_together / b.n AS confidence_b_to_a,
       c.orders_together * t.n / (a.n * b.n) AS lift
FROM c JOIN p a ON a.product_id = c.product_a JOIN p b ON b.product_id = c.product_b, t
