SELECT country_code, COUNT(country_code) AS total_no_stores
FROM clean_stores
WHERE locality IS NOT NULL
GROUP BY country_code
ORDER BY total_no_stores DESC, country_code
