WITH people AS (
  SELECT "index", user_uuid, date_of_birth, NULLIF(lower(trim(email_address)), '') AS email,
         lower(first_name || ' ' || last_name) AS name
  FROM clean_users
)
SELECT a."index" AS index_a, b."index" AS index_b, a.user_uuid AS user_uuid_a, b.user_uuid AS user_uuid_b,
       levenshtein(a.name, b.name) AS edits
FROM people a JOIN people b
  ON a."index" < b."index" AND a.user_uuid <> b.user_uuid
 AND (a.date_of_birth = b.date_of_birth OR a.email = b.email) AND levenshtein(a.name, b.name) <= 2
