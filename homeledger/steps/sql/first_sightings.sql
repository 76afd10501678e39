-- uses: first_snapshots
SELECT property_code, dlt_scrape_date, price, size, rooms, bathrooms, price_by_area
FROM first_snapshots
