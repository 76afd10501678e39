-- uses: home_lifespans
SELECT home_id, event, dlt_scrape_date, property_code, price, size, rooms, bathrooms, price_by_area
FROM (
    SELECT home_id, 'added' AS event, first_date AS dlt_scrape_date, first_code AS property_code
    FROM home_lifespans
    UNION ALL
    SELECT home_id, 'removed', last_date, last_code FROM home_lifespans
) JOIN snapshots USING (dlt_scrape_date, property_code)
WHERE if(event = 'added', scrape_no > 1, NOT live)
