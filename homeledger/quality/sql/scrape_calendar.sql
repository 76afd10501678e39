-- uses: stock_rows, scrape_dates
WITH days AS (
    SELECT unnest(generate_series(min(dlt_scrape_date), max(dlt_scrape_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM scrape_dates
), counted AS (
    SELECT calendar_date,
           (SELECT count(*) FROM snapshots WHERE dlt_scrape_date = calendar_date) AS adverts,
           (SELECT count(DISTINCT _dlt_id) FROM stock_rows WHERE dlt_scrape_date = calendar_date)
               AS homes,
           (SELECT max(dlt_scrape_date) FROM scrape_dates WHERE dlt_scrape_date < calendar_date)
               AS previous_scrape_date
    FROM days
)
SELECT c.calendar_date, c.adverts, c.homes,
       (c.adverts - c.homes) / nullif(c.adverts, 0) AS duplicate_share, c.previous_scrape_date,
       CASE WHEN c.adverts = 0 THEN 'missing' WHEN c.adverts < 0.8 * p.adverts THEN 'thin'
            ELSE 'ok' END AS state
FROM counted c LEFT JOIN counted p ON p.calendar_date = c.previous_scrape_date
