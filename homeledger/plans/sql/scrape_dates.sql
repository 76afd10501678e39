-- uses: snapshots
SELECT DISTINCT dlt_scrape_date, scrape_no, live FROM snapshots
