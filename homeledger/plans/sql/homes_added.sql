-- uses: first_snapshots, membership_status, run_stamp
WITH arrivals AS (
    SELECT * FROM first_snapshots WHERE scrape_no > 1
), new_groups AS (
    SELECT duplicate_group_id, count(*) AS group_rows, min(first_scrape_date) AS opened
    FROM membership_status LEFT JOIN arrivals ON property_code = duplicate_property_code
    GROUP BY ALL
    HAVING count(property_code) = count(*)
)
SELECT DISTINCT property_code, dlt_scrape_date, price, size, rooms, bathrooms, price_by_area,
       run_stamp.*, duplicate_group_id,
       coalesce(group_rows, 0) AS duplicate_adverts_added_count,
       'https://example.invalid/listing/' || property_code || '/' AS lookup_link
FROM arrivals
LEFT JOIN duplicate_memberships USING (property_code)
LEFT JOIN new_groups USING (duplicate_group_id), run_stamp
WHERE duplicate_group_id IS NULL OR dlt_scrape_date = opened
