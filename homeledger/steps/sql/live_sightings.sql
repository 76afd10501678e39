-- uses: snapshots
SELECT property_code, dlt_scrape_date, load_id, _dlt_id FROM snapshots WHERE live
