WITH nulled AS (
    SELECT "index",
           NULLIF(first_name, 'NULL') AS first_name, NULLIF(last_name, 'NULL') AS last_name,
           NULLIF(date_of_birth, 'NULL') AS date_of_birth, NULLIF(company, 'NULL') AS company,
           NULLIF(email_address, 'NULL') AS email_address, NULLIF(address, 'NULL') AS address,
           NULLIF(country, 'NULL') AS country, NULLIF(country_code, 'NULL') AS country_code,
           NULLIF(phone_number, 'NULL') AS phone_number, NULLIF(join_date, 'NULL') AS join_date,
           NULLIF(user_uuid, 'NULL') AS user_uuid
    FROM legacy_users
), born AS (
    SELECT * REPLACE (PARSE_DATE(date_of_birth) AS date_of_birth) FROM nulled
)
SELECT "index", first_name, last_name, date_of_birth, company, email_address, address, country,
       CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END AS country_code,
       phone_number, PARSE_DATE(join_date) AS join_date, user_uuid
FROM born
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
  AND company IS NOT NULL AND email_address IS NOT NULL AND address IS NOT NULL
  AND country IS NOT NULL AND country_code IS NOT NULL AND phone_number IS NOT NULL
  AND join_date IS NOT NULL AND user_uuid IS NOT NULL
