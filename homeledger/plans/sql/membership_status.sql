-- uses: duplicate_memberships, first_snapshots, last_snapshots
SELECT m."ID", m.property_code AS duplicate_property_code, m.duplicate_group_id,
       l.live IS TRUE AS advert_live,
       f.dlt_scrape_date AS first_scrape_date, l.dlt_scrape_date AS latest_scrape_date,
       m.dbt_loaded_at_utc, m.dbt_job_id
FROM duplicate_memberships m
LEFT JOIN first_snapshots f USING (property_code)
LEFT JOIN last_snapshots l USING (property_code)
