-- uses: same_home_pairs, different_home_pairs
SELECT first_duplicate, second_duplicate, if(count(*) = 2, 'conflict', min(said)) AS verdict
FROM (
    SELECT *, 'same' AS said FROM same_home_pairs
    UNION ALL
    SELECT *, 'distinct' FROM different_home_pairs
)
GROUP BY ALL
