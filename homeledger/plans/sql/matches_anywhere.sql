-- uses: snapshots
SELECT a.property_code AS first_duplicate, b.property_code AS second_duplicate,
       dlt_scrape_date, a.live, price,
       2 * 6371 * asin(sqrt(least(1, abs(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))) AS distance_km,
       a.located AND b.located AS in_range
FROM snapshots a JOIN snapshots b USING (dlt_scrape_date, price)
WHERE a.property_code < b.property_code AND a.agency <> b.agency AND distance_km < 1
