WITH user_country AS (
    SELECT user_uuid, arg_min(country_code, "index") AS country_code
    FROM clean_users
    WHERE user_uuid IS NOT NULL
    GROUP BY user_uuid
)
SELECT u.country_code, COUNT(*) AS order_lines,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales
FROM clean_orders o
JOIN user_country u ON o.user_uuid = u.user_uuid
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY u.country_code
