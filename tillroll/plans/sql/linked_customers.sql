SELECT * FROM (
WITH RECURSIVE accounts AS (
  SELECT DISTINCT user_uuid FROM clean_users
), shared AS (
  SELECT user_uuid, 'email' AS kind, lower(trim(email_address)) AS value FROM clean_users
  UNION SELECT user_uuid, 'phone', phone_number FROM clean_users
  UNION SELECT user_uuid, 'card', card_number FROM clean_orders WHERE user_uuid IN (SELECT user_uuid FROM accounts)
), firsts AS (
  SELECT user_uuid AS a, MIN(user_uuid) OVER (PARTITION BY kind, value) AS b FROM shared WHERE trim(value) <> ''
), links AS (
  SELECT a, b FROM firsts UNION SELECT b, a FROM firsts
), reached AS (
  SELECT user_uuid, user_uuid AS other FROM accounts
  UNION
  SELECT r.user_uuid, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT user_uuid, MIN(other) AS group_id, COUNT(*) AS accounts FROM reached GROUP BY user_uuid
)
