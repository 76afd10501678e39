SELECT coalesce(p._dlt_id, a._dlt_parent_id) AS page_id, p._dlt_load_id AS load_id,
       upper_range_position - lower_range_position AS expected,
       count(DISTINCT a._dlt_id) AS received,
       CASE WHEN count(p._dlt_id) = 0 THEN 'orphan' WHEN received = 0 THEN 'empty'
            WHEN received < expected THEN 'short' ELSE 'full' END AS state
FROM result_pages p FULL JOIN adverts a ON a._dlt_parent_id = p._dlt_id
GROUP BY 1, 2, 3
