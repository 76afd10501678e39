SELECT COLUMNS(*)::VARCHAR, 'reviewed_duplicates' AS feed FROM reviewed_duplicates
UNION ALL
SELECT COLUMNS(*)::VARCHAR, 'additional_duplicates' FROM additional_duplicates
