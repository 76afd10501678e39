-- uses: stage_reviewed_distinct
SELECT DISTINCT least(property_code_1, property_code_2) AS first_duplicate,
                greatest(property_code_1, property_code_2) AS second_duplicate
FROM stage_reviewed_distinct
WHERE property_code_1 <> property_code_2
