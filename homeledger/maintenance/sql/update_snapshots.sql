-- uses: snapshots
-- The result of a first run, which finds no stored table and so builds every date.
SELECT dlt_scrape_date, count(*) AS adverts, true AS rebuilt FROM snapshots GROUP BY 1
