-- uses: first_sightings, scrape_period
SELECT f.* FROM first_sightings f JOIN scrape_period ON dlt_scrape_date > first_date
