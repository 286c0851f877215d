SELECT CAST(year(opening_date) AS INTEGER) AS opening_year, store_type, COUNT(*) AS stores
FROM clean_stores
GROUP BY ALL
