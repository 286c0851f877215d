SELECT d.time_period,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales,
       COUNT(*) AS order_lines
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY d.time_period
