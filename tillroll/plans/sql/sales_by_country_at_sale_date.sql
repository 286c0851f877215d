SELECT h.country_code, COUNT(*) AS order_lines,
       CAST(SUM(COALESCE(o.product_quantity * p.product_price, 0)) AS DECIMAL(38,2)) AS total_sales
FROM clean_orders o
JOIN sale_timestamps t ON o.date_uuid = t.date_uuid
JOIN clean_products p ON o.product_code = p.product_code
LEFT JOIN customer_history h ON h.user_uuid = o.user_uuid AND t.sale_time IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= CAST(t.sale_time AS DATE))
  AND (h.valid_to IS NULL OR h.valid_to > CAST(t.sale_time AS DATE))
GROUP BY h.country_code
