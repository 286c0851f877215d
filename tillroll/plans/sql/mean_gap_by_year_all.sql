WITH timed AS (
    SELECT d."year", s.sale_time, s."index"
    FROM sale_timestamps s JOIN clean_dates d ON s."index" = d."index"
    WHERE s.sale_time IS NOT NULL
), gaps AS (
    SELECT "year",
           epoch_us(sale_time) - epoch_us(LAG(sale_time) OVER (ORDER BY sale_time, "index")) AS gap
    FROM timed
)
SELECT "year", COUNT(gap) AS gaps, CAST(SUM(gap) // COUNT(gap) AS BIGINT) AS mean_gap_us
FROM gaps
WHERE gap IS NOT NULL
GROUP BY "year"
