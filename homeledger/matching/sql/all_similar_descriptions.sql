-- uses: last_snapshots
-- Every true pair. The job may miss a few whose similarity is close to the threshold.
WITH texts AS (
    SELECT property_code, regexp_extract_all(lower(description), '[^ \t\r\n]+') AS words
    FROM last_snapshots
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY property_code) AS set_size
    FROM (
        SELECT DISTINCT property_code,
               unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)])
                   AS run
        FROM texts
        WHERE len(words) >= 20
    )
)
SELECT a.property_code AS first_code, b.property_code AS second_code,
       count(*) / (a.set_size + b.set_size - count(*)) AS similarity
FROM runs a JOIN runs b USING (run)
WHERE a.property_code < b.property_code
GROUP BY a.property_code, b.property_code, a.set_size, b.set_size
HAVING similarity >= 0.8
