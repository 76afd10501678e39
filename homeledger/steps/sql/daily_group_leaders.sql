-- uses: snapshots, members
SELECT min(property_code) AS property_code, dlt_scrape_date, duplicate_group_id
FROM snapshots JOIN members USING (property_code)
GROUP BY ALL
