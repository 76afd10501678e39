-- uses: queued_pairs
WITH old_seats AS (
    FROM stage_reviewed_duplicates QUALIFY _dlt_load_id < max(_dlt_load_id) OVER ()
    UNION ALL
    FROM stage_additional_duplicates QUALIFY _dlt_load_id < max(_dlt_load_id) OVER ()
), old_distinct AS (
    SELECT list_sort([property_code_1, property_code_2]) AS codes
    FROM stage_reviewed_distinct QUALIFY _dlt_load_id < max(_dlt_load_id) OVER ()
), old_open AS (
    SELECT DISTINCT first_duplicate, second_duplicate,
           coalesce(a.duplicate_group_id, '') AS one, coalesce(b.duplicate_group_id, '') AS other,
           (first_duplicate, second_duplicate, one, other) AS place
    FROM matches_anywhere
    ANTI JOIN old_distinct ON codes = [first_duplicate, second_duplicate]
    LEFT JOIN old_seats a ON a.property_code = first_duplicate
    LEFT JOIN old_seats b ON b.property_code = second_duplicate
    WHERE live
    QUALIFY bool_or(a.duplicate_group_id = b.duplicate_group_id)
        OVER (PARTITION BY first_duplicate, second_duplicate) IS NOT TRUE
), either_queue AS (
    SELECT first_duplicate, second_duplicate, false AS now
    FROM old_open
    QUALIFY one || other = ''
         OR place IN (min(place) OVER (PARTITION BY one), min(place) OVER (PARTITION BY other))
    UNION ALL
    SELECT first_duplicate, second_duplicate, true FROM queued_pairs
)
SELECT first_duplicate, second_duplicate, bool_or(NOT now) AS was_queued, bool_or(now) AS is_queued,
       coalesce(verdict, 'open') AS verdict
FROM either_queue LEFT JOIN pair_verdicts USING (first_duplicate, second_duplicate)
GROUP BY ALL
