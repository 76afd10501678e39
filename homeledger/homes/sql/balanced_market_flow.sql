-- uses: home_entries_and_exits, scrape_dates
SELECT dlt_scrape_date,
       (SELECT count(*) FROM home_lifespans
        WHERE d.dlt_scrape_date BETWEEN first_date AND last_date) AS stock,
       (SELECT count(DISTINCT home_id) FROM adverts_by_home WHERE scrape_no = d.scrape_no) AS seen,
       (SELECT count(*) FROM home_entries_and_exits
        WHERE event = 'added' AND dlt_scrape_date = d.dlt_scrape_date) AS added,
       (SELECT count(*) FROM home_entries_and_exits
        WHERE event = 'removed' AND dlt_scrape_date = d.dlt_scrape_date) AS removed
FROM scrape_dates d
