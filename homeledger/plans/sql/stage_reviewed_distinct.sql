-- uses: run_stamp
SELECT sha256(property_code_1 || '_' || property_code_2) AS "ID", *
FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM reviewed_distinct), run_stamp
