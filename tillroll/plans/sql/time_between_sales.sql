WITH timed AS (SELECT * FROM sale_timestamps WHERE sale_time IS NOT NULL),
prev AS (
    SELECT "index", date_uuid, sale_time,
           LAG(sale_time) OVER (ORDER BY sale_time, "index") AS previous_time
    FROM timed
)
SELECT "index", date_uuid, sale_time, previous_time,
       CAST(epoch_us(sale_time) - epoch_us(previous_time) AS BIGINT) AS gap_us
FROM prev
