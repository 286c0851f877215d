SELECT o."index", o.date_uuid,
       TRY_CAST(d."year" || '-' || d."month" || '-' || d."day" || ' ' || d."timestamp" AS TIMESTAMP)
           AS sale_time,
       d."year", d."month", o.store_code, s.store_type, s.country_code, o.product_code,
       p.category, o.product_quantity,
       CAST(o.product_quantity * p.product_price AS DECIMAL(18,2)) AS line_total
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
JOIN clean_stores s ON o.store_code = s.store_code
JOIN clean_products p ON o.product_code = p.product_code
