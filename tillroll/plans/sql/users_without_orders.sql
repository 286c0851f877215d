SELECT u."index", u.user_uuid, u.join_date
FROM clean_users u
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.user_uuid = u.user_uuid)
