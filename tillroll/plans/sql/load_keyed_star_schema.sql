SELECT 'dim_users' AS table_name, "index" AS row_id, CASE WHEN user_uuid IS NULL THEN 'no_key'
  WHEN "index" < MAX("index") OVER (PARTITION BY user_uuid) THEN 'superseded' ELSE 'loaded' END AS outcome
FROM clean_users
UNION ALL
SELECT 'dim_card_details' AS table_name, "index" AS row_id, CASE WHEN card_number IS NULL THEN 'no_key'
  WHEN "index" < MAX("index") OVER (PARTITION BY card_number) THEN 'superseded' ELSE 'loaded' END AS outcome
FROM clean_cards
UNION ALL
SELECT 'dim_store_details' AS table_name, "index" AS row_id, CASE WHEN store_code IS NULL THEN 'no_key'
  WHEN "index" < MAX("index") OVER (PARTITION BY store_code) THEN 'superseded' ELSE 'loaded' END AS outcome
FROM clean_stores
UNION ALL
SELECT 'dim_products' AS table_name, "index" AS row_id, CASE WHEN product_code IS NULL THEN 'no_key'
  WHEN "index" < MAX("index") OVER (PARTITION BY product_code) THEN 'superseded' ELSE 'loaded' END AS outcome
FROM clean_products
UNION ALL
SELECT 'dim_date_times' AS table_name, "index" AS row_id, CASE WHEN date_uuid IS NULL THEN 'no_key'
  WHEN "index" < MAX("index") OVER (PARTITION BY date_uuid) THEN 'superseded' ELSE 'loaded' END AS outcome
FROM clean_dates
UNION ALL
SELECT 'orders_table', "index", CASE WHEN (user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM clean_users WHERE user_uuid IS NOT NULL))
  OR (card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM clean_cards WHERE card_number IS NOT NULL))
  OR (store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM clean_stores WHERE store_code IS NOT NULL))
  OR (product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM clean_products WHERE product_code IS NOT NULL))
  OR (date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM clean_dates WHERE date_uuid IS NOT NULL))
  THEN 'orphan' ELSE 'loaded' END
FROM clean_orders
