-- uses: first_snapshots, members
WITH entries AS (
    SELECT duplicate_group_id, agency, min(dlt_scrape_date) AS start,
           count(*) OVER (PARTITION BY agency) AS homes
    FROM first_snapshots JOIN members USING (property_code)
    WHERE agency <> '-'
    GROUP BY duplicate_group_id, agency
)
SELECT a.agency AS agency_1, b.agency AS agency_2, count(*) AS shared_homes,
       count(*) FILTER (a.start < b.start) AS first_earlier,
       count(*) FILTER (b.start < a.start) AS second_earlier,
       count(*) / (a.homes + b.homes - count(*)) AS overlap
FROM entries a JOIN entries b USING (duplicate_group_id)
WHERE a.agency < b.agency
GROUP BY a.agency, b.agency, a.homes, b.homes
