-- uses: different_home_pairs, last_snapshots
SELECT first_duplicate, second_duplicate, a.price - b.price AS price_differential,
       if(a.located AND b.located,
          2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))),
          NULL) AS distance_km
FROM different_home_pairs
JOIN last_snapshots a ON a.property_code = first_duplicate
JOIN last_snapshots b ON b.property_code = second_duplicate
