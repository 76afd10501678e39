-- uses: pairs_within_group, merge_duplicate_groups, different_home_pairs
WITH RECURSIVE walks AS (
    SELECT property_code AS origin, property_code AS reached, 0::BIGINT AS hops,
           merged_group_id, merged_groups
    FROM merge_duplicate_groups
    WHERE property_code IN (SELECT first_duplicate FROM different_home_pairs)
    UNION
    SELECT origin, property_code_2, hops + 1, merged_group_id, merged_groups
    FROM walks JOIN pairs_within_group ON property_code_1 = reached
    WHERE hops < merged_groups
)
SELECT origin AS property_code_1, reached AS property_code_2, min(hops) AS hops, merged_group_id
FROM walks JOIN different_home_pairs ON origin = first_duplicate AND reached = second_duplicate
GROUP BY ALL
