WITH nulled AS (
    SELECT "index",
           CASE WHEN address IN ('NULL', 'N/A') THEN NULL ELSE address END AS address,
           CASE WHEN longitude IN ('NULL', 'N/A') THEN NULL ELSE longitude END AS longitude,
           CASE WHEN lat IN ('NULL', 'N/A') THEN NULL ELSE lat END AS lat,
           CASE WHEN locality IN ('NULL', 'N/A') THEN NULL ELSE locality END AS locality,
           CASE WHEN store_code IN ('NULL', 'N/A') THEN NULL ELSE store_code END AS store_code,
           CASE WHEN staff_numbers IN ('NULL', 'N/A') THEN NULL ELSE staff_numbers END AS staff_numbers,
           CASE WHEN opening_date IN ('NULL', 'N/A') THEN NULL ELSE opening_date END AS opening_date,
           CASE WHEN store_type IN ('NULL', 'N/A') THEN NULL ELSE store_type END AS store_type,
           CASE WHEN latitude IN ('NULL', 'N/A') THEN NULL ELSE latitude END AS latitude,
           CASE WHEN country_code IN ('NULL', 'N/A') THEN NULL ELSE country_code END AS country_code,
           CASE WHEN continent IN ('NULL', 'N/A') THEN NULL ELSE continent END AS continent
    FROM store_details
)
SELECT "index", address, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       locality, store_code,
       CAST(regexp_replace(staff_numbers, '[A-Za-z]', '', 'g') AS SMALLINT) AS staff_numbers,
       PARSE_DATE(opening_date) AS opening_date, store_type, country_code,
       CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America'
            ELSE continent END AS continent
FROM nulled
WHERE coalesce(address, longitude, lat, locality, store_code, staff_numbers, opening_date,
               store_type, latitude, country_code, continent) IS NOT NULL
  AND lat IS NULL
