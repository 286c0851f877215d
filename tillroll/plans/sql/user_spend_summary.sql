SELECT o.user_uuid, COUNT(*) AS order_lines, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_spent
FROM clean_orders o
JOIN clean_products p ON o.product_code = p.product_code
WHERE o.user_uuid IS NOT NULL
GROUP BY o.user_uuid
