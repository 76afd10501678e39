-- uses: home_lifespans, scrape_dates
WITH weeks AS (
    SELECT unnest(generate_series(
               date_trunc('week', min(dlt_scrape_date)), max(dlt_scrape_date), INTERVAL 7 DAY
           ))::DATE AS week_start,
           min(dlt_scrape_date) AS first_scrape
    FROM scrape_dates
)
SELECT province, operation, week_start,
       count(*) FILTER (first_date > first_scrape AND first_date - week_start BETWEEN 0 AND 6)
           AS added,
       count(*) FILTER (NOT live AND last_date - week_start BETWEEN 0 AND 6) AS removed,
       count(*) FILTER (first_date <= week_start + 6 AND (live OR last_date > week_start + 6))
           AS closing_stock,
       closing_stock / nullif(removed, 0) AS weeks_of_supply
FROM home_lifespans, weeks
GROUP BY province, operation, week_start
