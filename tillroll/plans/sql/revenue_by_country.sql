SELECT s.country_code,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales,
       COUNT(*) AS order_lines
FROM clean_orders o
JOIN clean_stores s ON o.store_code = s.store_code
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY s.country_code
