WITH cells AS (
    SELECT 'dim_users' AS table_name, "index" AS row_id, 'first_name' AS column_name,
           length(first_name) > 255 AS too_long, FALSE AS not_uuid FROM clean_users
    UNION ALL SELECT 'dim_users', "index", 'last_name', length(last_name) > 255, FALSE FROM clean_users
    UNION ALL SELECT 'dim_users', "index", 'country_code', length(country_code) > 2, FALSE FROM clean_users
    UNION ALL SELECT 'dim_users', "index", 'user_uuid', FALSE, NOT regexp_full_match(user_uuid, UUID_PATTERN) FROM clean_users
    UNION ALL SELECT 'dim_card_details', "index", 'card_number', length(card_number) > 19, FALSE FROM clean_cards
    UNION ALL SELECT 'dim_card_details', "index", 'expiry_date', length(expiry_date) > 5, FALSE FROM clean_cards
    UNION ALL SELECT 'dim_store_details', "index", 'locality', length(locality) > 255, FALSE FROM clean_stores
    UNION ALL SELECT 'dim_store_details', "index", 'store_code', length(store_code) > 12, FALSE FROM clean_stores
    UNION ALL SELECT 'dim_store_details', "index", 'store_type', length(store_type) > 255, FALSE FROM clean_stores
    UNION ALL SELECT 'dim_store_details', "index", 'country_code', length(country_code) > 2, FALSE FROM clean_stores
    UNION ALL SELECT 'dim_store_details', "index", 'continent', length(continent) > 255, FALSE FROM clean_stores
    UNION ALL SELECT 'dim_products', "index", 'ean', length(ean) > 17, FALSE FROM clean_products
    UNION ALL SELECT 'dim_products', "index", 'product_code', length(product_code) > 11, FALSE FROM clean_products
    UNION ALL SELECT 'dim_products', "index", 'weight_class', length(weight_class) > 14, FALSE FROM clean_products
    UNION ALL SELECT 'dim_products', "index", 'uuid', FALSE, NOT regexp_full_match(uuid, UUID_PATTERN) FROM clean_products
    UNION ALL SELECT 'orders_table', "index", 'card_number', length(card_number) > 19, FALSE FROM clean_orders
    UNION ALL SELECT 'orders_table', "index", 'store_code', length(store_code) > 12, FALSE FROM clean_orders
    UNION ALL SELECT 'orders_table', "index", 'product_code', length(product_code) > 11, FALSE FROM clean_orders
    UNION ALL SELECT 'orders_table', "index", 'date_uuid', FALSE, NOT regexp_full_match(date_uuid, UUID_PATTERN) FROM clean_orders
    UNION ALL SELECT 'orders_table', "index", 'user_uuid', FALSE, NOT regexp_full_match(user_uuid, UUID_PATTERN) FROM clean_orders
    UNION ALL SELECT 'dim_date_times', "index", 'month', length("month") > 2, FALSE FROM clean_dates
    UNION ALL SELECT 'dim_date_times', "index", 'year', length("year") > 4, FALSE FROM clean_dates
    UNION ALL SELECT 'dim_date_times', "index", 'day', length("day") > 2, FALSE FROM clean_dates
    UNION ALL SELECT 'dim_date_times', "index", 'time_period', length(time_period) > 10, FALSE FROM clean_dates
    UNION ALL SELECT 'dim_date_times', "index", 'date_uuid', FALSE, NOT regexp_full_match(date_uuid, UUID_PATTERN) FROM clean_dates
)
SELECT table_name, row_id, column_name, CASE WHEN too_long THEN 'too_long' ELSE 'not_uuid' END AS rule
FROM cells
WHERE too_long OR not_uuid
