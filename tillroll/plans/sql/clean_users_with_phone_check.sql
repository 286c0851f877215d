SELECT "index", first_name, last_name, date_of_birth, company, email_address, address, country,
       country_code,
       CASE WHEN country_code = 'GB' AND NOT regexp_full_match(phone_number, UK_PHONE_PATTERN)
            THEN NULL ELSE phone_number END AS phone_number,
       join_date, user_uuid
FROM clean_users
