-- uses: grouped_open_pairs
WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY first_duplicate, second_duplicate,
                 first_duplicate_group_id NULLS FIRST, second_duplicate_group_id NULLS FIRST
    ) AS place
    FROM grouped_open_pairs
)
SELECT * EXCLUDE (place)
FROM numbered
WHERE coalesce(first_duplicate_group_id, second_duplicate_group_id) IS NULL
   OR place IN (SELECT min(place) FROM numbered GROUP BY first_duplicate_group_id)
   OR place IN (SELECT min(place) FROM numbered GROUP BY second_duplicate_group_id)
