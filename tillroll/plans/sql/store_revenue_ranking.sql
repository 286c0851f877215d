WITH per_store AS (
    SELECT s.store_code, MIN_BY(s.country_code, s."index") AS country_code,
           MIN_BY(s.store_type, s."index") AS store_type,
           SUM(o.product_quantity * p.product_price) AS sales
    FROM clean_orders o
    JOIN clean_stores s ON o.store_code = s.store_code
    JOIN clean_products p ON o.product_code = p.product_code
    GROUP BY s.store_code
)
SELECT store_code, country_code, store_type,
       CAST(ROUND(sales, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(RANK() OVER (PARTITION BY country_code ORDER BY sales DESC) AS INTEGER) AS country_rank
FROM per_store
