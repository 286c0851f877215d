WITH dotted AS (
    SELECT unnamed_0, weight,
           CASE WHEN suffix(weight, ' .') THEN substr(weight, 1, length(weight) - 2)
                ELSE weight END AS w1
    FROM products
), grams AS (
    SELECT *, CASE WHEN suffix(w1, 'ml') THEN substr(w1, 1, length(w1) - 2) || 'g'
                   ELSE w1 END AS w2
    FROM dotted
), unit AS (
    SELECT *,
           CASE WHEN suffix(w2, 'kg') THEN CAST(1000 AS DOUBLE)
                WHEN suffix(w2, 'oz') THEN CAST(28.35 AS DOUBLE)
                WHEN suffix(w2, 'g') THEN CAST(1 AS DOUBLE) END AS factor,
           CASE WHEN suffix(w2, 'kg') OR suffix(w2, 'oz') THEN substr(w2, 1, length(w2) - 2)
                WHEN suffix(w2, 'g') THEN substr(w2, 1, length(w2) - 1) END AS body
    FROM grams
), parts AS (
    SELECT *, string_split(body, ' x ') AS pieces FROM unit
)
SELECT unnamed_0 AS product_row, weight,
       CASE WHEN factor IS NOT NULL
             AND list_bool_and(list_transform(pieces,
                     lambda p: regexp_full_match(p, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')))
            THEN list_reduce(list_transform(pieces, lambda p: CAST(trim(p) AS DOUBLE)), lambda a, b: a * b)
                 * factor / 1000 END AS weight_kg
FROM parts
