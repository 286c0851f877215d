SELECT "index", COUNT(*) AS copies
FROM orders_table
GROUP BY ALL
HAVING COUNT(*) > 1
