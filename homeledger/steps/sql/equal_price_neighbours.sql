-- uses: live_offers
SELECT a.property_code AS first_duplicate, b.property_code AS second_duplicate,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
FROM live_offers a JOIN live_offers b USING (price)
WHERE a.property_code < b.property_code AND distance_km < 1
