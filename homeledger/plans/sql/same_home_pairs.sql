-- uses: members
SELECT DISTINCT a.property_code AS first_duplicate, b.property_code AS second_duplicate
FROM members a JOIN members b USING (duplicate_group_id)
WHERE a.property_code < b.property_code
