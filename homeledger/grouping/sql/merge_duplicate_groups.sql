-- uses: merged_members
SELECT DISTINCT property_code, merged_group_id,
       count(DISTINCT property_code) OVER home AS codes,
       count(DISTINCT duplicate_group_id) OVER home AS merged_groups
FROM merged_members
WINDOW home AS (PARTITION BY merged_group_id)
