-- uses: duplicate_memberships
SELECT DISTINCT property_code, duplicate_group_id FROM duplicate_memberships WHERE "ID" IS NOT NULL
