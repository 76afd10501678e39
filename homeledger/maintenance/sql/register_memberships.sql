-- uses: distinct_uploads
SELECT property_code, duplicate_group_id, count(*) AS source_rows,
       min(_dlt_load_id) AS first_load_id, max(_dlt_load_id) AS last_load_id,
       bool_or(feed = 'reviewed_duplicates') AS reviewed
FROM distinct_uploads
WHERE property_code IS NOT NULL AND duplicate_group_id IS NOT NULL
GROUP BY ALL
