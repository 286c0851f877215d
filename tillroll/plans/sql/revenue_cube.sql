SELECT d.year, s.country_code, p.category, GROUPING(d.year) = 1 AS all_years,
       GROUPING(s.country_code) = 1 AS all_countries, GROUPING(p.category) = 1 AS all_categories,
       CAST(SUM(COALESCE(o.product_quantity * p.product_price, 0)) AS DECIMAL(38,2)) AS total_sales,
       COUNT(*) AS order_lines
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
JOIN clean_stores s ON o.store_code = s.store_code
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY CUBE (d.year, s.country_code, p.category)
