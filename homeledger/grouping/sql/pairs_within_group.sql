-- uses: members
SELECT a.property_code AS property_code_1, b.property_code AS property_code_2,
       min(duplicate_group_id) AS duplicate_group_id, count(*) AS shared_groups
FROM members a JOIN members b USING (duplicate_group_id)
WHERE a.property_code <> b.property_code
GROUP BY ALL
