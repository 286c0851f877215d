SELECT "index", date_uuid,
       TRY_CAST("year" || '-' || "month" || '-' || "day" || ' ' || "timestamp" AS TIMESTAMP) AS sale_time
FROM clean_dates
