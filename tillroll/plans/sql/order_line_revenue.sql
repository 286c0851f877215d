SELECT o."index", o.product_code, o.product_quantity, p.product_price,
       CAST(o.product_quantity * p.product_price AS DECIMAL(18,2)) AS line_total
FROM clean_orders o
JOIN clean_products p ON o.product_code = p.product_code
