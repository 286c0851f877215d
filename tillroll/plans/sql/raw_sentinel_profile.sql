SELECT 'legacy_users' AS table_name, 'first_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "first_name" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "first_name" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("first_name", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'last_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "last_name" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "last_name" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("last_name", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'date_of_birth' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "date_of_birth" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "date_of_birth" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("date_of_birth", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'company' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "company" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "company" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("company", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'email_address' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "email_address" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "email_address" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("email_address", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'address' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "address" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "address" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("address", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'country' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "country" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "country" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("country", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'country_code' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "country_code" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "country_code" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("country_code", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'phone_number' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "phone_number" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "phone_number" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("phone_number", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'join_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "join_date" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "join_date" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("join_date", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'legacy_users' AS table_name, 'user_uuid' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "user_uuid" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "user_uuid" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("user_uuid", '\s*')) AS blank_cells
FROM legacy_users
UNION ALL
SELECT 'card_details' AS table_name, 'card_number' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "card_number" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "card_number" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("card_number", '\s*')) AS blank_cells
FROM card_details
UNION ALL
SELECT 'card_details' AS table_name, 'expiry_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "expiry_date" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "expiry_date" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("expiry_date", '\s*')) AS blank_cells
FROM card_details
UNION ALL
SELECT 'card_details' AS table_name, 'card_provider' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "card_provider" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "card_provider" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("card_provider", '\s*')) AS blank_cells
FROM card_details
UNION ALL
SELECT 'card_details' AS table_name, 'date_payment_confirmed' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "date_payment_confirmed" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "date_payment_confirmed" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("date_payment_confirmed", '\s*')) AS blank_cells
FROM card_details
UNION ALL
SELECT 'card_details' AS table_name, 'card_number_expiry_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "card_number_expiry_date" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "card_number_expiry_date" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("card_number_expiry_date", '\s*')) AS blank_cells
FROM card_details
UNION ALL
SELECT 'card_details' AS table_name, 'unnamed_0' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "unnamed_0" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "unnamed_0" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("unnamed_0", '\s*')) AS blank_cells
FROM card_details
UNION ALL
SELECT 'store_details' AS table_name, 'address' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "address" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "address" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("address", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'longitude' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "longitude" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "longitude" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("longitude", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'lat' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "lat" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "lat" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("lat", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'locality' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "locality" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "locality" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("locality", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'store_code' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "store_code" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "store_code" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("store_code", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'staff_numbers' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "staff_numbers" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "staff_numbers" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("staff_numbers", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'opening_date' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "opening_date" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "opening_date" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("opening_date", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'store_type' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "store_type" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "store_type" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("store_type", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'latitude' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "latitude" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "latitude" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("latitude", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'country_code' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "country_code" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "country_code" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("country_code", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'store_details' AS table_name, 'continent' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "continent" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "continent" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("continent", '\s*')) AS blank_cells
FROM store_details
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "product_name" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "product_name" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("product_name", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_price' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "product_price" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "product_price" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("product_price", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'weight' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "weight" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "weight" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("weight", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "category" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "category" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("category", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'ean' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "ean" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "ean" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("ean", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'date_added' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "date_added" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "date_added" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("date_added", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'uuid' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "uuid" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "uuid" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("uuid", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'availability' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "availability" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "availability" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("availability", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_code' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "product_code" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "product_code" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("product_code", '\s*')) AS blank_cells
FROM products
UNION ALL
SELECT 'orders_table' AS table_name, 'date_uuid' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "date_uuid" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "date_uuid" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("date_uuid", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'first_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "first_name" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "first_name" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("first_name", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'last_name' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "last_name" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "last_name" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("last_name", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'user_uuid' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "user_uuid" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "user_uuid" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("user_uuid", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'card_number' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "card_number" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "card_number" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("card_number", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'store_code' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "store_code" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "store_code" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("store_code", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'product_code' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "product_code" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "product_code" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("product_code", '\s*')) AS blank_cells
FROM orders_table
UNION ALL
SELECT 'date_details' AS table_name, 'timestamp' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "timestamp" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("timestamp", '\s*')) AS blank_cells
FROM date_details
UNION ALL
SELECT 'date_details' AS table_name, 'month' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "month" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "month" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("month", '\s*')) AS blank_cells
FROM date_details
UNION ALL
SELECT 'date_details' AS table_name, 'year' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "year" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "year" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("year", '\s*')) AS blank_cells
FROM date_details
UNION ALL
SELECT 'date_details' AS table_name, 'day' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "day" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "day" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("day", '\s*')) AS blank_cells
FROM date_details
UNION ALL
SELECT 'date_details' AS table_name, 'time_period' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "time_period" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "time_period" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("time_period", '\s*')) AS blank_cells
FROM date_details
UNION ALL
SELECT 'date_details' AS table_name, 'date_uuid' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "date_uuid" IS NULL) AS null_cells,
       COUNT(*) FILTER (WHERE "date_uuid" IN ('NULL', 'NULL NULL', 'N/A')) AS sentinel_cells,
       COUNT(*) FILTER (WHERE regexp_full_match("date_uuid", '\s*')) AS blank_cells
FROM date_details
