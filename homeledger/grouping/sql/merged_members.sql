-- uses: members
WITH RECURSIVE group_links AS (
    SELECT DISTINCT a.duplicate_group_id AS one, b.duplicate_group_id AS other
    FROM members a JOIN members b USING (property_code)
), reachable AS (
    FROM group_links
    UNION
    SELECT r.one, l.other FROM reachable r JOIN group_links l ON l.one = r.other
)
SELECT property_code, duplicate_group_id, min(other) AS merged_group_id
FROM members JOIN reachable ON one = duplicate_group_id
GROUP BY ALL
