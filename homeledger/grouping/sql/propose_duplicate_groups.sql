-- uses: candidate_pair_history
WITH RECURSIVE linked AS (
    FROM same_home_pairs
    UNION
    SELECT first_duplicate, second_duplicate FROM candidate_pair_history WHERE verdict = 'open'
), links(one, other) AS (
    FROM linked UNION SELECT second_duplicate, first_duplicate FROM linked
), reachable AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
), proposed AS (
    SELECT one AS property_code, min(other) AS home_code, count(*) AS codes,
           count(first_duplicate) > 0 AS barred
    FROM reachable
    LEFT JOIN different_home_pairs ON one = first_duplicate AND other = second_duplicate
    GROUP BY ALL
)
SELECT property_code, home_code, codes,
       property_code NOT IN (SELECT property_code FROM members) AS is_new,
       bool_or(barred) OVER (PARTITION BY home_code) AS contradicted
FROM proposed
