-- uses: home_snapshots
WITH placed AS (
    SELECT operation, floor(latitude * 100)::BIGINT AS cell_y,
           floor(longitude * 100)::BIGINT AS cell_x, price_by_area
    FROM home_snapshots
    WHERE live AND located AND price_by_area > 0
), cells AS (
    SELECT operation, cell_y, cell_x, count(*) AS homes,
           median(price_by_area) AS median_price_by_area
    FROM placed
    GROUP BY ALL
)
SELECT c.*, count(*) AS area_homes, avg(p.price_by_area) AS area_mean_price_by_area
FROM cells c
JOIN placed p ON p.operation IS NOT DISTINCT FROM c.operation
             AND abs(p.cell_y - c.cell_y) <= 1 AND abs(p.cell_x - c.cell_x) <= 1
GROUP BY ALL
