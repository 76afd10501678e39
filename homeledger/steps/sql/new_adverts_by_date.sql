-- uses: new_adverts
SELECT dlt_scrape_date, count(*) AS new_adverts FROM new_adverts GROUP BY ALL
