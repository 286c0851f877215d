WITH pairs AS (SELECT DISTINCT card_number, card_provider FROM clean_cards)
SELECT c.card_provider, COUNT(*) AS order_lines,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(o.product_quantity * p.product_price), 2) AS DECIMAL(38,2)) AS total_sales
FROM clean_orders o
JOIN pairs c ON o.card_number = c.card_number
JOIN clean_products p ON o.product_code = p.product_code
GROUP BY c.card_provider
