SELECT 'legacy_users' AS table_name, 'date_of_birth' AS column_name, date_of_birth AS raw_text,
       COUNT(*) AS cells, PARSE_DATE(date_of_birth) AS parsed_date
FROM legacy_users WHERE date_of_birth IS NOT NULL GROUP BY date_of_birth
UNION ALL
SELECT 'legacy_users', 'join_date', join_date, COUNT(*), PARSE_DATE(join_date)
FROM legacy_users WHERE join_date IS NOT NULL GROUP BY join_date
UNION ALL
SELECT 'card_details', 'date_payment_confirmed', date_payment_confirmed, COUNT(*),
       PARSE_DATE(date_payment_confirmed)
FROM card_details WHERE date_payment_confirmed IS NOT NULL GROUP BY date_payment_confirmed
UNION ALL
SELECT 'store_details', 'opening_date', opening_date, COUNT(*), PARSE_DATE(opening_date)
FROM store_details WHERE opening_date IS NOT NULL GROUP BY opening_date
UNION ALL
SELECT 'products', 'date_added', date_added, COUNT(*), PARSE_DATE(date_added)
FROM products WHERE date_added IS NOT NULL GROUP BY date_added
