WITH per_year AS (
    SELECT "year", gaps, mean_gap_us, mean_gap_us // 1000 AS ms FROM mean_gap_by_year_all
)
SELECT "year",
       '"hours": ' || CAST(ms // 3600000 AS VARCHAR) ||
       ', "minutes": ' || CAST((ms % 3600000) // 60000 AS VARCHAR) ||
       ' , "seconds": ' || CAST((ms % 60000) // 1000 AS VARCHAR) ||
       ' , "milliseconds": ' || CAST(ms % 1000 AS VARCHAR) AS actual_time_taken
FROM per_year
ORDER BY mean_gap_us DESC, "year"
LIMIT 5
