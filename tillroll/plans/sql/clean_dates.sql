SELECT "index", "timestamp", "month", "year", "day", time_period, date_uuid
FROM date_details
WHERE length(date_uuid) = 36
