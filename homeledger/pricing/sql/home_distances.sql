-- uses: home_snapshots
WITH current_homes AS (
    SELECT * FROM home_snapshots WHERE live AND located
)
SELECT a.property_code, b.property_code AS other_code,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km,
       a.operation = b.operation AND a.property_type = b.property_type AS same_kind,
       a.price_by_area, b.price_by_area AS other_price_by_area
FROM current_homes a, current_homes b
WHERE distance_km < 1
