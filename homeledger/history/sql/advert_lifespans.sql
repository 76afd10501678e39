-- uses: snapshots
SELECT property_code, min(dlt_scrape_date) AS first_date, max(dlt_scrape_date) AS last_date,
       count(*) AS dates_seen, max(scrape_no) - min(scrape_no) + 1 - count(*) AS dates_missed,
       first(price ORDER BY scrape_no) AS first_price, last(price ORDER BY scrape_no) AS last_price,
       bool_or(live) AS live, min(scrape_no) = 1 AS opening_stock
FROM snapshots
WHERE property_code IS NOT NULL
GROUP BY ALL
