WITH users_kept AS (SELECT "index" FROM clean_users),
cards_all AS (SELECT row_number() OVER (ORDER BY page, line) - 1 AS "index", * FROM card_details),
stores_nulled AS (
    SELECT "index", lat,
           coalesce(NULLIF(NULLIF(address, 'NULL'), 'N/A'), NULLIF(NULLIF(longitude, 'NULL'), 'N/A'),
                    NULLIF(NULLIF(lat, 'NULL'), 'N/A'), NULLIF(NULLIF(locality, 'NULL'), 'N/A'),
                    NULLIF(NULLIF(store_code, 'NULL'), 'N/A'), NULLIF(NULLIF(staff_numbers, 'NULL'), 'N/A'),
                    NULLIF(NULLIF(opening_date, 'NULL'), 'N/A'), NULLIF(NULLIF(store_type, 'NULL'), 'N/A'),
                    NULLIF(NULLIF(latitude, 'NULL'), 'N/A'), NULLIF(NULLIF(country_code, 'NULL'), 'N/A'),
                    NULLIF(NULLIF(continent, 'NULL'), 'N/A')) IS NULL AS empty,
           NULLIF(NULLIF(lat, 'NULL'), 'N/A') IS NOT NULL AS marked
    FROM store_details
)
SELECT 'legacy_users' AS table_name, u."index" AS row_id,
       CASE WHEN coalesce(NULLIF(first_name, 'NULL'), NULLIF(last_name, 'NULL'),
                          NULLIF(date_of_birth, 'NULL'), NULLIF(company, 'NULL'),
                          NULLIF(email_address, 'NULL'), NULLIF(address, 'NULL'),
                          NULLIF(country, 'NULL'), NULLIF(country_code, 'NULL'),
                          NULLIF(phone_number, 'NULL'), NULLIF(join_date, 'NULL'),
                          NULLIF(user_uuid, 'NULL')) IS NULL THEN 'empty'
            ELSE 'incomplete' END AS reason
FROM legacy_users u
WHERE u."index" NOT IN (SELECT "index" FROM users_kept)
UNION ALL
SELECT 'card_details', c."index",
       CASE WHEN coalesce(
                CASE WHEN card_number IN ('NULL', 'NULL NULL') THEN NULL ELSE card_number END,
                CASE WHEN expiry_date IN ('NULL', 'NULL NULL') THEN NULL ELSE expiry_date END,
                CASE WHEN card_provider IN ('NULL', 'NULL NULL') THEN NULL ELSE card_provider END,
                CASE WHEN date_payment_confirmed IN ('NULL', 'NULL NULL') THEN NULL
                     ELSE date_payment_confirmed END,
                CASE WHEN card_number_expiry_date IN ('NULL', 'NULL NULL') THEN NULL
                     ELSE card_number_expiry_date END,
                CASE WHEN unnamed_0 IN ('NULL', 'NULL NULL') THEN NULL ELSE unnamed_0 END) IS NULL
            THEN 'empty' ELSE 'incomplete' END
FROM cards_all c
WHERE c."index" NOT IN (SELECT "index" FROM clean_cards)
UNION ALL
SELECT 'store_details', "index", CASE WHEN empty THEN 'empty' ELSE 'junk_marker' END
FROM stores_nulled
WHERE empty OR marked
UNION ALL
SELECT 'products', unnamed_0, 'incomplete'
FROM products
WHERE unnamed_0 NOT IN (SELECT "index" FROM clean_products)
UNION ALL
SELECT 'date_details', "index", 'bad_id'
FROM date_details
WHERE date_uuid IS NULL OR length(date_uuid) <> 36
