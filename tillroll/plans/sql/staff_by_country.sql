SELECT CAST(SUM(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code
FROM clean_stores
GROUP BY country_code
ORDER BY total_staff_numbers DESC NULLS FIRST, country_code
