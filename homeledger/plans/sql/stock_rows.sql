-- uses: snapshots, duplicate_memberships, members
SELECT * FROM snapshots ANTI JOIN duplicate_memberships USING (property_code)
UNION ALL
SELECT s.*
FROM snapshots s JOIN duplicate_memberships m USING (property_code)
WHERE m.duplicate_group_id IS NULL
UNION ALL
SELECT s.*
FROM snapshots s
JOIN (
    SELECT dlt_scrape_date, min(property_code) AS property_code
    FROM snapshots JOIN members USING (property_code)
    GROUP BY dlt_scrape_date, duplicate_group_id
) USING (dlt_scrape_date, property_code)
