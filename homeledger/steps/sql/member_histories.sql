-- uses: group_histories
SELECT *
FROM (
    SELECT property_code, duplicate_group_id, count(*) AS own_rows
    FROM duplicate_memberships
    GROUP BY ALL
) LEFT JOIN group_histories USING (duplicate_group_id)
