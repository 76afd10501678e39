-- uses: stock_rows
SELECT * FROM snapshots SEMI JOIN stock_rows USING (dlt_scrape_date, property_code)
