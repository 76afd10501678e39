-- uses: snapshots, members
SELECT coalesce('g' || duplicate_group_id, 'a' || property_code) AS home_id, *
FROM snapshots LEFT JOIN members USING (property_code)
WHERE property_code IS NOT NULL
