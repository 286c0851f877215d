SELECT TRY_CAST(d."year" || '-' || d."month" || '-' || d."day" AS DATE) AS sale_date,
       COUNT(*) AS order_lines
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
WHERE sale_date IS NOT NULL
GROUP BY sale_date
ORDER BY order_lines DESC, sale_date
LIMIT 10
