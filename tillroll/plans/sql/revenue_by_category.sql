SELECT p.category,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units
FROM clean_orders o
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY p.category
