WITH placed AS (
  SELECT "index", store_code, radians(latitude) AS lat, radians(longitude) AS lon FROM clean_stores
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a."index" AS index_a, b."index" AS index_b, a.store_code AS store_code_a, b.store_code AS store_code_b,
         2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
                                       + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS distance_km
  FROM placed a JOIN placed b ON a."index" < b."index"
)
SELECT * FROM pairs WHERE distance_km <= 25
