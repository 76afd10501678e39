-- uses: last_snapshots, membership_status, run_stamp
WITH departures AS (
    SELECT * FROM last_snapshots WHERE NOT live
), gone_groups AS (
    SELECT duplicate_group_id, count(*) AS group_rows, min(first_scrape_date) AS opened
    FROM membership_status LEFT JOIN departures ON property_code = duplicate_property_code
    GROUP BY ALL
    HAVING count(property_code) = count(*)
)
SELECT property_code, dlt_scrape_date, price, size, rooms, bathrooms, price_by_area,
       run_stamp.*, duplicate_group_id
FROM departures
LEFT JOIN duplicate_memberships USING (property_code)
LEFT JOIN gone_groups USING (duplicate_group_id), run_stamp, range(coalesce(group_rows, 1))
WHERE duplicate_group_id IS NULL OR dlt_scrape_date = opened
