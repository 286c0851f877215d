SELECT COUNT(o.product_code) AS number_of_sales,
       CAST(SUM(o.product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location
FROM clean_orders o
JOIN clean_stores s ON o.store_code = s.store_code
GROUP BY location
ORDER BY location DESC
