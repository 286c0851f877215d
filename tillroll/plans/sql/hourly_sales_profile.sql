SELECT CASE WHEN contains(d."timestamp", ':')
            THEN TRY_CAST(split_part(d."timestamp", ':', 1) AS INTEGER) END AS "hour",
       COUNT(*) AS order_lines, CAST(SUM(o.product_quantity) AS BIGINT) AS units
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
WHERE "hour" BETWEEN 0 AND 23
GROUP BY "hour"
