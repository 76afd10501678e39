-- uses: duplicate_memberships
SELECT _dlt_id, "ID" FROM duplicate_memberships
