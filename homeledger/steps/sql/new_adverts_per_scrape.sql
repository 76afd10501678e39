-- uses: new_adverts, scrape_dates
SELECT dlt_scrape_date, count(property_code) AS new_adverts
FROM scrape_dates LEFT JOIN new_adverts USING (dlt_scrape_date)
GROUP BY ALL
