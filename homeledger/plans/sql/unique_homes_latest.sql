-- uses: latest_stock_rows, run_stamp
SELECT property_code, price, operation, size, rooms, bathrooms, municipality, price_by_area,
       _dlt_id, dlt_scrape_date, duplicate_group_id, live_listings, all_time_listings, run_stamp.*
FROM latest_stock_rows, run_stamp
