WITH records AS (
  SELECT * FROM clean_users
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_uuid, join_date ORDER BY "index" DESC) = 1
), texts AS (
  SELECT *, to_json({'a': first_name, 'b': last_name, 'c': date_of_birth, 'd': company, 'e': email_address,
                     'f': address, 'g': country, 'h': country_code, 'i': phone_number}) AS details FROM records
), versions AS (
  SELECT * FROM texts
  QUALIFY details IS DISTINCT FROM LAG(details) OVER (PARTITION BY user_uuid ORDER BY join_date NULLS FIRST)
)
SELECT user_uuid, first_name, last_name, date_of_birth, company, email_address, address, country, country_code,
       phone_number, join_date AS valid_from,
       LEAD(join_date) OVER (PARTITION BY user_uuid ORDER BY join_date NULLS FIRST) AS valid_to
FROM versions
