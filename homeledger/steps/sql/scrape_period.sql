-- uses: snapshots
SELECT min(dlt_scrape_date) AS first_date, max(dlt_scrape_date) AS last_date FROM snapshots
