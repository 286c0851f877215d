SELECT TRY_CAST(d."year" AS INTEGER) AS "year", TRY_CAST(d."month" AS INTEGER) AS "month",
       s.store_type,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
JOIN clean_stores s ON o.store_code = s.store_code
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY ALL
