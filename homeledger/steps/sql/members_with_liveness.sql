-- uses: members, last_snapshots
SELECT m.*, live IS TRUE AS advert_live
FROM members m LEFT JOIN last_snapshots USING (property_code)
