-- uses: sightings
SELECT *,
       coalesce(contact_info__microsite_short_name, '-') AS agency,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located,
       dense_rank() OVER (ORDER BY dlt_scrape_date) AS scrape_no,
       dlt_scrape_date = max(dlt_scrape_date) OVER () AS live
FROM sightings
QUALIFY row_number() OVER (
    PARTITION BY dlt_scrape_date, property_code ORDER BY load_id DESC, _dlt_id
) = 1
