WITH per_type AS (
    SELECT s.store_type, SUM(o.product_quantity * p.product_price) AS sales
    FROM clean_orders o
    JOIN clean_stores s ON o.store_code = s.store_code
    JOIN clean_products p ON o.product_code = p.product_code
    GROUP BY s.store_type
)
SELECT store_type, CAST(ROUND(sales, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(ROUND(CAST(sales AS DECIMAL(38,6)) * 100 / NULLIF(SUM(sales) OVER (), 0), 2)
            AS DECIMAL(38,2)) AS "percentage_total(%)"
FROM per_type
ORDER BY sales DESC, store_type
