-- uses: daily_market_flow
SELECT dlt_scrape_date, properties_added, properties_removed FROM daily_market_flow
