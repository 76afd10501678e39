-- uses: stage_reviewed_duplicates, stage_additional_duplicates
SELECT * FROM stage_reviewed_duplicates
UNION ALL
SELECT * FROM stage_additional_duplicates
