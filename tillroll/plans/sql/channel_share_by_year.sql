WITH per AS (
    SELECT TRY_CAST(d."year" AS INTEGER) AS "year",
           CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location,
           COUNT(*) AS order_lines, CAST(SUM(o.product_quantity) AS BIGINT) AS units
    FROM clean_orders o
    JOIN clean_dates d ON o.date_uuid = d.date_uuid
    JOIN clean_stores s ON o.store_code = s.store_code
    GROUP BY ALL
)
SELECT "year", location, order_lines, units,
       CAST(order_lines AS DOUBLE) / SUM(order_lines) OVER (PARTITION BY "year") AS line_share
FROM per
