-- uses: stage_reviewed_distinct
SELECT * FROM stage_reviewed_distinct
