-- uses: first_snapshots, member_histories
SELECT property_code, dlt_scrape_date, duplicate_group_id
FROM first_snapshots LEFT JOIN member_histories USING (property_code)
WHERE duplicate_group_id IS NULL OR (all_scraped AND dlt_scrape_date = group_first_date)
