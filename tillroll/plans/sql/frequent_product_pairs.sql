WITH bought AS (
  SELECT DISTINCT user_uuid, product_code FROM clean_orders
  WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL
), buyers AS (
  SELECT product_code, COUNT(*) AS n FROM bought GROUP BY product_code
), everyone AS (
  SELECT COUNT(DISTINCT user_uuid) AS n FROM bought
), pairs AS (
  SELECT a.product_code AS product_a, b.product_code AS product_b, COUNT(*) AS customers
  FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code < b.product_code
  GROUP BY 1, 2
)
SELECT product_a, product_b, customers, CAST(customers AS DOUBLE) * e.n / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_code = product_a JOIN buyers b ON b.product_code = product_b
CROSS JOIN everyone e
WHERE customers * 1000 >= e.n
