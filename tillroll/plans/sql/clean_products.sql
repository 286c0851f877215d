WITH weighed AS (
    SELECT p.* REPLACE (w.weight_kg AS weight)
    FROM products p JOIN normalize_weights w ON p.unnamed_0 = w.product_row
)
SELECT unnamed_0 AS "index", product_name,
       CAST(replace(product_price, '£', '') AS DECIMAL(12,2)) AS product_price,
       weight, category, ean, PARSE_DATE(date_added) AS date_added, uuid,
       CASE WHEN availability = 'available' THEN TRUE
            WHEN availability = 'removed' THEN FALSE END AS still_available,
       product_code,
       CASE WHEN weight < 1 THEN 'small' WHEN weight < 10 THEN 'medium'
            WHEN weight < 40 THEN 'large' ELSE 'freight' END AS weight_class
FROM weighed
WHERE product_name IS NOT NULL AND product_price IS NOT NULL AND weight IS NOT NULL
  AND category IS NOT NULL AND ean IS NOT NULL AND date_added IS NOT NULL
  AND uuid IS NOT NULL AND availability IS NOT NULL AND product_code IS NOT NULL
