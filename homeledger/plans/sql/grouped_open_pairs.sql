-- uses: matches_anywhere, pair_verdicts, duplicate_memberships
SELECT DISTINCT first_duplicate, second_duplicate,
       a.duplicate_group_id AS first_duplicate_group_id,
       b.duplicate_group_id AS second_duplicate_group_id
FROM matches_anywhere
ANTI JOIN pair_verdicts USING (first_duplicate, second_duplicate)
LEFT JOIN duplicate_memberships a ON a.property_code = first_duplicate
LEFT JOIN duplicate_memberships b ON b.property_code = second_duplicate
WHERE live
