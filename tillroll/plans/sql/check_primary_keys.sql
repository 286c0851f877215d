SELECT 'dim_users' AS table_name, user_uuid AS key_value, COUNT(*) AS row_count
FROM clean_users GROUP BY user_uuid HAVING user_uuid IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_card_details', card_number, COUNT(*)
FROM clean_cards GROUP BY card_number HAVING card_number IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_store_details', store_code, COUNT(*)
FROM clean_stores GROUP BY store_code HAVING store_code IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_products', product_code, COUNT(*)
FROM clean_products GROUP BY product_code HAVING product_code IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_date_times', date_uuid, COUNT(*)
FROM clean_dates GROUP BY date_uuid HAVING date_uuid IS NULL OR COUNT(*) > 1
