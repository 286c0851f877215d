SELECT o.product_code, arg_min(p.product_name, p."index") AS product_name,
       COUNT(*) AS order_lines, CAST(SUM(o.product_quantity) AS BIGINT) AS units
FROM clean_orders o
JOIN clean_products p ON o.product_code = p.product_code
WHERE p.still_available = FALSE
GROUP BY o.product_code
