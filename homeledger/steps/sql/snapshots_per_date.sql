-- uses: snapshots
SELECT dlt_scrape_date, count(*) AS adverts FROM snapshots GROUP BY ALL ORDER BY 1 DESC
