-- uses: snapshots
SELECT DISTINCT ON (property_code) *
FROM snapshots
WHERE property_code IS NOT NULL
ORDER BY property_code, dlt_scrape_date
