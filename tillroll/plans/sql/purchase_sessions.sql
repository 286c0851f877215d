WITH bought AS (
  SELECT o.user_uuid, t.sale_time, COALESCE(o.product_quantity, 0) AS units,
         LAG(t.sale_time) OVER (PARTITION BY o.user_uuid ORDER BY t.sale_time) AS before
  FROM clean_orders o JOIN sale_timestamps t ON o.date_uuid = t.date_uuid
  WHERE o.user_uuid IS NOT NULL AND t.sale_time IS NOT NULL
), numbered AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR sale_time - before > INTERVAL 2160 HOURS THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_uuid ORDER BY sale_time) AS session
  FROM bought
)
SELECT user_uuid, MIN(sale_time) AS first_sale, MAX(sale_time) AS last_sale, COUNT(*) AS order_lines,
       CAST(SUM(units) AS BIGINT) AS units
FROM numbered GROUP BY user_uuid, session
