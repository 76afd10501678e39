-- uses: scrape_dates
SELECT dlt_scrape_date FROM scrape_dates
