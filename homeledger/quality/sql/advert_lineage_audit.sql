-- uses: snapshots
WITH traced AS (
    SELECT _dlt_id, property_code::VARCHAR AS property_code,
           (SELECT min(_dlt_load_id) FROM result_pages p WHERE p._dlt_id = a._dlt_parent_id)
               AS load_id,
           copies,
           (SELECT count(*) FROM snapshots s WHERE s._dlt_id = a._dlt_id) AS snapshot_rows
    FROM (
        SELECT _dlt_id, property_code, _dlt_parent_id, count(*) AS copies FROM adverts GROUP BY ALL
    ) a
)
SELECT *, CASE WHEN load_id IS NULL THEN 'no_page'
               WHEN load_id NOT IN (SELECT load_id FROM loads) THEN 'no_load'
               WHEN load_id NOT IN (SELECT load_id FROM load_dates) THEN 'no_date'
               WHEN snapshot_rows > 0 THEN 'kept'
               ELSE 'superseded' END AS fate
FROM traced
