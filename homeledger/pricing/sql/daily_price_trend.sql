-- uses: home_snapshots
WITH daily AS (
    SELECT dlt_scrape_date, municipality, operation, count(*) AS homes,
           avg(price) FILTER (price > 1) AS mean_price,
           median(price) FILTER (price > 1) AS median_price,
           median(price_by_area) FILTER (price_by_area > 0) AS median_price_by_area
    FROM home_snapshots
    GROUP BY ALL
)
SELECT now.*, now.median_price_by_area / before.median_price_by_area AS week_ratio
FROM daily now
LEFT JOIN daily before
  ON before.dlt_scrape_date = now.dlt_scrape_date - 7
 AND before.municipality IS NOT DISTINCT FROM now.municipality
 AND before.operation IS NOT DISTINCT FROM now.operation
