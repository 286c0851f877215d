SELECT CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales,
       s.store_type, MAX(s.country_code) AS country_code
FROM clean_orders o
JOIN clean_stores s ON o.store_code = s.store_code
JOIN clean_products p ON o.product_code = p.product_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type
ORDER BY total_sales, s.store_type
