-- uses: home_distances
WITH RECURSIVE near AS (
    SELECT property_code, other_code FROM home_distances WHERE distance_km < 0.5
), counted AS (
    SELECT property_code, count(*) AS neighbours FROM near GROUP BY ALL
), near_core AS (
    SELECT * FROM near WHERE other_code IN (SELECT property_code FROM counted WHERE neighbours >= 5)
), reachable AS (
    FROM near_core
    UNION
    SELECT r.property_code, n.other_code
    FROM reachable r JOIN near_core n ON n.property_code = r.other_code
)
SELECT property_code, neighbours,
       CASE WHEN neighbours >= 5 THEN 'core' WHEN count(other_code) > 0 THEN 'border'
            ELSE 'noise' END AS role,
       min(other_code) AS hotspot
FROM counted LEFT JOIN reachable USING (property_code)
GROUP BY property_code, neighbours
