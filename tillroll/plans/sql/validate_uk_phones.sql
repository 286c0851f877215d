SELECT "index", phone_number, regexp_full_match(phone_number, UK_PHONE_PATTERN) AS valid
FROM legacy_users
WHERE country_code IN ('GB', 'GGB')
