-- uses: sightings
SELECT dlt_scrape_date, property_code,
       count(DISTINCT _dlt_id) AS sightings, count(DISTINCT load_id) AS load_count,
       min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY load_id DESC, _dlt_id) AS kept_price
FROM sightings
WHERE property_code IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (price, size, description)) > 1
