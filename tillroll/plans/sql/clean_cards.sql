WITH numbered AS (
    SELECT row_number() OVER (ORDER BY page, line) - 1 AS "index", * FROM card_details
), nulled AS (
    SELECT "index",
           CASE WHEN card_number IN ('NULL', 'NULL NULL') THEN NULL ELSE card_number END AS card_number,
           CASE WHEN expiry_date IN ('NULL', 'NULL NULL') THEN NULL ELSE expiry_date END AS expiry_date,
           CASE WHEN card_provider IN ('NULL', 'NULL NULL') THEN NULL ELSE card_provider END AS card_provider,
           CASE WHEN date_payment_confirmed IN ('NULL', 'NULL NULL') THEN NULL
                ELSE date_payment_confirmed END AS date_payment_confirmed,
           CASE WHEN card_number_expiry_date IN ('NULL', 'NULL NULL') THEN NULL
                ELSE card_number_expiry_date END AS fused,
           CASE WHEN unnamed_0 IN ('NULL', 'NULL NULL') THEN NULL ELSE unnamed_0 END AS unnamed_0
    FROM numbered
), split AS (
    SELECT "index",
           CASE WHEN fused IS NOT NULL THEN trim(substr(fused, 1, greatest(length(fused) - 5, 0)))
                ELSE card_number END AS card_number,
           CASE WHEN fused IS NOT NULL THEN right(fused, 5) ELSE expiry_date END AS expiry_date,
           card_provider, date_payment_confirmed,
           coalesce(card_number, expiry_date, card_provider, date_payment_confirmed, fused,
                    unnamed_0) IS NULL AS empty
    FROM nulled
), digits AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(replace(card_number, '?', '')), '[0-9]+')
             THEN trim(replace(card_number, '?', '')) END AS card_number)
    FROM split
)
SELECT "index", card_number, expiry_date, card_provider,
       PARSE_DATE(date_payment_confirmed) AS date_payment_confirmed
FROM digits
WHERE NOT empty AND card_number IS NOT NULL AND expiry_date IS NOT NULL
  AND card_provider IS NOT NULL AND date_payment_confirmed IS NOT NULL
