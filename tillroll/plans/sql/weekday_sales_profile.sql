SELECT CAST(isodow(TRY_CAST(d."year" || '-' || d."month" || '-' || d."day" AS DATE)) AS INTEGER)
           AS weekday,
       COUNT(*) AS order_lines
FROM clean_orders o
JOIN clean_dates d ON o.date_uuid = d.date_uuid
WHERE weekday IS NOT NULL
GROUP BY weekday
