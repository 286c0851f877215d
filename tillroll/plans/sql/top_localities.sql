SELECT locality, COUNT(locality) AS total_no_stores
FROM clean_stores
WHERE locality IS NOT NULL
GROUP BY locality
HAVING COUNT(locality) >= 10
ORDER BY total_no_stores DESC, locality
