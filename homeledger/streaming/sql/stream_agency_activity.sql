-- uses: sightings
SELECT dlt_scrape_date - days_in::INTEGER AS window_start,
       coalesce(contact_info__microsite_short_name, '-') AS agency,
       count(DISTINCT property_code) AS adverts,
       count(DISTINCT (property_code, dlt_scrape_date)) AS advert_days, max(price) AS max_price
FROM sightings, range(7) offsets(days_in)
WHERE property_code IS NOT NULL
GROUP BY ALL
