-- uses: snapshots, run_stamp
SELECT property_code, price, operation, size, rooms, bathrooms, municipality, latitude, longitude,
       description, price_by_area, _dlt_id, dlt_scrape_date, run_stamp.*
FROM snapshots, run_stamp
