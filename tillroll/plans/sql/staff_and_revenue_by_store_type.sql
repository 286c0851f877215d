WITH per_type AS (
    SELECT store_type, COUNT(*) AS stores, CAST(SUM(staff_numbers) AS BIGINT) AS total_staff
    FROM clean_stores
    GROUP BY store_type
), revenue AS (
    SELECT s.store_type, SUM(o.product_quantity * p.product_price) AS sales
    FROM clean_orders o
    JOIN clean_stores s ON o.store_code = s.store_code
    JOIN clean_products p ON o.product_code = p.product_code
    GROUP BY s.store_type
)
SELECT t.store_type, t.stores, t.total_staff,
       CAST(ROUND(coalesce(r.sales, 0), 2) AS DECIMAL(38,2)) AS total_sales
FROM per_type t
LEFT JOIN revenue r ON t.store_type IS NOT DISTINCT FROM r.store_type
