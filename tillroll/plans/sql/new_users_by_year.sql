SELECT CAST(year(join_date) AS INTEGER) AS join_year, COUNT(*) AS new_users
FROM clean_users
GROUP BY ALL
