-- uses: members, snapshots
WITH seats AS (
    SELECT property_code, duplicate_group_id, count(*) AS membership_rows, "ID" IS NULL AS blank
    FROM duplicate_memberships
    GROUP BY ALL
), described AS (
    SELECT *,
           (SELECT count(*) FROM members WHERE property_code = s.property_code) AS group_count,
           (SELECT count(*) FROM members WHERE duplicate_group_id = s.duplicate_group_id) AS codes,
           EXISTS (FROM snapshots WHERE property_code = s.property_code) AS scraped
    FROM seats s
)
SELECT property_code, duplicate_group_id, problem, membership_rows
FROM described, LATERAL (VALUES
    ('blank', true),
    ('repeated', membership_rows > 1),
    ('several_groups', group_count > 1),
    ('never_scraped', NOT scraped),
    ('lone_member', codes = 1)
) checks(problem, found)
WHERE found AND blank = (problem = 'blank')
