-- uses: run_stamp
SELECT sha256(property_code || '_' || duplicate_group_id) AS "ID", *
FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM additional_duplicates), run_stamp
