SELECT p._dlt_load_id AS load_id, alert_name,
       max(total_pages) AS expected_pages, count(DISTINCT actual_page) AS received_pages,
       max(total) AS expected_adverts, count(DISTINCT a._dlt_id) AS received_adverts,
       count(l.inserted_at) > 0 AS recorded,
       (recorded AND received_pages >= expected_pages AND received_adverts >= expected_adverts)
           IS TRUE AS complete
FROM result_pages p
LEFT JOIN adverts a ON a._dlt_parent_id = p._dlt_id
LEFT JOIN loads l ON l.load_id = p._dlt_load_id AND l.status = 0
GROUP BY 1, 2
