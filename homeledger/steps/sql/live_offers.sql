-- uses: snapshots
SELECT property_code, price, agency, latitude, longitude
FROM snapshots
WHERE live AND located AND property_code IS NOT NULL AND price IS NOT NULL
