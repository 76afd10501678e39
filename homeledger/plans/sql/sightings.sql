-- uses: load_dates
SELECT a.* REPLACE (a.property_code::VARCHAR AS property_code), l.dlt_scrape_date, l.load_id
FROM adverts a
JOIN (SELECT DISTINCT _dlt_id, _dlt_load_id FROM result_pages) p ON p._dlt_id = a._dlt_parent_id
JOIN load_dates l ON l.load_id = p._dlt_load_id
