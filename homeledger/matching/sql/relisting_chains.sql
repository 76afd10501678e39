-- uses: relisted_adverts
WITH RECURSIVE ancestors AS (
    SELECT property_code, previous_code AS original_code, 1::BIGINT AS relistings
    FROM relisted_adverts
    UNION ALL
    SELECT a.property_code, r.previous_code, relistings + 1
    FROM ancestors a JOIN relisted_adverts r ON r.property_code = a.original_code
)
SELECT a.*, f.dlt_scrape_date AS original_date, f.price AS original_price, l.price AS last_price,
       l.dlt_scrape_date - f.dlt_scrape_date + 1 AS true_days
FROM ancestors a
JOIN first_snapshots f ON f.property_code = a.original_code
JOIN last_snapshots l ON l.property_code = a.property_code
WHERE original_code NOT IN (SELECT property_code FROM relisted_adverts)
