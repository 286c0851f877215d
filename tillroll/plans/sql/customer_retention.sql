WITH bought AS (
  SELECT DISTINCT o.user_uuid, CAST(d.year AS INT) AS sale_year
  FROM clean_orders o JOIN clean_dates d ON o.date_uuid = d.date_uuid
  WHERE o.user_uuid IS NOT NULL AND regexp_full_match(d.year, '[0-9]{4}')
), firsts AS (
  SELECT user_uuid, MIN(sale_year) AS cohort_year FROM bought GROUP BY user_uuid
), sizes AS (
  SELECT cohort_year, COUNT(*) AS size FROM firsts GROUP BY cohort_year
)
SELECT f.cohort_year, b.sale_year, COUNT(*) AS customers, COUNT(*) / MAX(s.size) AS retention
FROM bought b JOIN firsts f USING (user_uuid) JOIN sizes s ON s.cohort_year = f.cohort_year
GROUP BY f.cohort_year, b.sale_year
