-- uses: members
SELECT *, count(*) OVER (PARTITION BY duplicate_group_id) AS group_codes FROM members
