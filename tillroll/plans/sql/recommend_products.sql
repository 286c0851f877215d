WITH bought AS (
  SELECT DISTINCT user_uuid, product_code FROM clean_orders
  WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL
), buyers AS (
  SELECT product_code, COUNT(*) AS n FROM bought GROUP BY product_code
), pairs AS (
  SELECT a.product_code AS one, b.product_code AS other, COUNT(*) AS n
  FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code GROUP BY 1, 2
), alike AS (
  SELECT one, other, CAST(p.n AS DOUBLE) / (a.n + b.n - p.n) AS score
  FROM pairs p JOIN buyers a ON a.product_code = one JOIN buyers b ON b.product_code = other
  WHERE other IN (SELECT product_code FROM clean_products WHERE still_available)
), candidates AS (
  SELECT user_uuid, other AS product_code, MAX(score) AS score
  FROM bought JOIN alike ON one = product_code
  WHERE (user_uuid, other) NOT IN (SELECT (user_uuid, product_code) FROM bought) GROUP BY 1, 2
), ranked AS (
  SELECT user_uuid, ROW_NUMBER() OVER (PARTITION BY user_uuid ORDER BY score DESC, product_code) AS position,
         product_code, score
  FROM candidates
)
SELECT * FROM ranked WHERE position <= 10
