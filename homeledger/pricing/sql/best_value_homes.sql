-- uses: home_snapshots
WITH rated AS (
    SELECT municipality, operation, property_code, price_by_area,
           median(price_by_area) OVER peers AS peer_median,
           price_by_area / peer_median AS value_ratio
    FROM home_snapshots
    WHERE live AND price_by_area > 0 AND municipality || operation || property_type IS NOT NULL
    WINDOW peers AS (PARTITION BY municipality, operation, property_type)
    QUALIFY count(*) OVER peers >= 5
)
SELECT municipality, operation,
       row_number() OVER (PARTITION BY municipality, operation ORDER BY value_ratio, property_code)
           AS position,
       property_code, price_by_area, peer_median, value_ratio
FROM rated
QUALIFY position <= 10
