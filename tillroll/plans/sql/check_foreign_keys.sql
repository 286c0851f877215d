SELECT 'date_uuid' AS key_column, o.date_uuid AS key_value, COUNT(*) AS order_lines
FROM clean_orders o
WHERE o.date_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_dates d WHERE d.date_uuid = o.date_uuid)
GROUP BY o.date_uuid
UNION ALL
SELECT 'user_uuid', o.user_uuid, COUNT(*)
FROM clean_orders o
WHERE o.user_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_users d WHERE d.user_uuid = o.user_uuid)
GROUP BY o.user_uuid
UNION ALL
SELECT 'card_number', o.card_number, COUNT(*)
FROM clean_orders o
WHERE o.card_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_cards d WHERE d.card_number = o.card_number)
GROUP BY o.card_number
UNION ALL
SELECT 'store_code', o.store_code, COUNT(*)
FROM clean_orders o
WHERE o.store_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_stores d WHERE d.store_code = o.store_code)
GROUP BY o.store_code
UNION ALL
SELECT 'product_code', o.product_code, COUNT(*)
FROM clean_orders o
WHERE o.product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_products d WHERE d.product_code = o.product_code)
GROUP BY o.product_code
