-- uses: duplicate_memberships
SELECT "ID", property_code, duplicate_group_id FROM duplicate_memberships
