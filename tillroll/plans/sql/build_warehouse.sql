SELECT 'dim_users' AS table_name, COUNT(*) AS row_count FROM clean_users
UNION ALL SELECT 'dim_card_details', COUNT(*) FROM clean_cards
UNION ALL SELECT 'dim_store_details', COUNT(*) FROM clean_stores
UNION ALL SELECT 'dim_products', COUNT(*) FROM clean_products
UNION ALL SELECT 'orders_table', COUNT(*) FROM clean_orders
UNION ALL SELECT 'dim_date_times', COUNT(*) FROM clean_dates
