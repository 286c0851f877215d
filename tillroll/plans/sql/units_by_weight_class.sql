SELECT p.weight_class, COUNT(o.product_code) AS order_lines,
  CAST(COALESCE(SUM(o.product_quantity), 0) AS BIGINT) AS units
FROM clean_products p
LEFT JOIN clean_orders o ON o.product_code = p.product_code
GROUP BY p.weight_class
