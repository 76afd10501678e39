-- uses: sightings
SELECT _dlt_id, property_code, _dlt_parent_id, load_id, dlt_scrape_date FROM sightings
