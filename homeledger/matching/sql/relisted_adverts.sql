-- uses: first_snapshots, last_snapshots
SELECT DISTINCT ON (a.property_code)
       a.property_code, b.property_code AS previous_code, a.dlt_scrape_date AS first_date,
       a.dlt_scrape_date - b.dlt_scrape_date AS gap_days, b.price AS old_price, a.price AS new_price
FROM first_snapshots a JOIN last_snapshots b USING (operation, size, rooms, agency)
WHERE gap_days BETWEEN 1 AND 14 AND a.located AND b.located
   AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) < 1
ORDER BY a.property_code, gap_days, previous_code
