-- uses: snapshots
WITH RECURSIVE listed AS (
    SELECT DISTINCT agency, nullif(contact_info__phone1__phone_number, '') AS phone
    FROM snapshots
    WHERE agency NOT IN ('', '-')
), reachable AS (
    SELECT agency, agency AS other FROM listed
    UNION
    SELECT r.agency, b.agency
    FROM reachable r JOIN listed a ON a.agency = r.other JOIN listed b ON b.phone = a.phone
)
SELECT agency, min(other) AS network, count(*) AS agencies FROM reachable GROUP BY ALL
