-- uses: scrape_dates, homes_added, homes_removed, run_stamp
SELECT dlt_scrape_date,
       (SELECT count(*) FROM homes_added WHERE dlt_scrape_date = d.dlt_scrape_date)
           AS properties_added,
       (SELECT count(*) FROM homes_removed WHERE dlt_scrape_date = d.dlt_scrape_date)
           AS properties_removed,
       run_stamp.*
FROM scrape_dates d, run_stamp
ORDER BY 1 DESC
