-- uses: snapshots
SELECT dlt_scrape_date, property_code, load_id, _dlt_id, price FROM snapshots
