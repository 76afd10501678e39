-- uses: snapshots
WITH contents AS (
    SELECT property_code, dlt_scrape_date,
           struct_pack(price, size, rooms, bathrooms, status, num_photos, description) AS content
    FROM snapshots
    WHERE property_code IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY property_code ORDER BY dlt_scrape_date)
        AS version
    FROM (
        SELECT *, content IS DISTINCT FROM
                  lag(content) OVER (PARTITION BY property_code ORDER BY dlt_scrape_date) AS starts
        FROM contents
    )
), runs AS (
    SELECT property_code, version, content, min(dlt_scrape_date) AS valid_from,
           max(dlt_scrape_date) AS last_seen, count(*) AS dates_seen
    FROM numbered
    GROUP BY ALL
)
SELECT property_code, version, valid_from,
       lead(valid_from) OVER (PARTITION BY property_code ORDER BY version) AS valid_to,
       last_seen, dates_seen, content.*
FROM runs
