-- uses: adverts_by_home
SELECT home_id, count(DISTINCT property_code) AS adverts,
       min(dlt_scrape_date) AS first_date, max(dlt_scrape_date) AS last_date,
       last_date - first_date + 1 AS days_on_market, bool_or(live) AS live,
       first(property_code ORDER BY scrape_no, property_code) AS first_code,
       first(property_code ORDER BY scrape_no DESC, property_code) AS last_code,
       first(operation ORDER BY scrape_no, property_code) AS operation,
       first(province ORDER BY scrape_no, property_code) AS province
FROM adverts_by_home
GROUP BY home_id
