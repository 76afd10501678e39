-- uses: home_distances
SELECT property_code,
       row_number() OVER (PARTITION BY property_code ORDER BY distance_km, other_code) AS position,
       other_code AS comparable_code, distance_km,
       price_by_area / other_price_by_area AS price_ratio
FROM home_distances
WHERE property_code <> other_code AND same_kind AND price_by_area > 0 AND other_price_by_area > 0
QUALIFY position <= 5
