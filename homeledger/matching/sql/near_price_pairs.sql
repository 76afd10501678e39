-- uses: snapshots
WITH priced AS (
    SELECT * FROM snapshots WHERE live AND located AND price > 0
)
SELECT a.property_code AS first_duplicate, b.property_code AS second_duplicate,
       a.price AS first_price, b.price AS second_price, a.price - b.price AS price_differential,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
FROM priced a, priced b
WHERE a.property_code < b.property_code AND a.agency <> b.agency AND a.price <> b.price
  AND 20 * abs(a.price - b.price) <= greatest(a.price, b.price) AND distance_km < 1
