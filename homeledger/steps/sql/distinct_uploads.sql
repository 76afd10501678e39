-- uses: uploaded_memberships
SELECT DISTINCT * FROM uploaded_memberships
