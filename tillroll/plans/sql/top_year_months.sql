SELECT CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales,
       d."year", d."month"
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY d."year", d."month"
ORDER BY total_sales DESC, d."year", d."month"
LIMIT 10
