-- uses: duplicate_memberships, group_representatives
SELECT DISTINCT property_code
FROM duplicate_memberships
ANTI JOIN group_representatives ON top_code = property_code
WHERE property_code IS NOT NULL AND NOT EXISTS (FROM group_representatives WHERE top_code IS NULL)
