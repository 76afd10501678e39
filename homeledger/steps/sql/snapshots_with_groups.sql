-- uses: snapshots, duplicate_memberships
SELECT property_code, dlt_scrape_date, duplicate_group_id
FROM snapshots LEFT JOIN duplicate_memberships USING (property_code)
