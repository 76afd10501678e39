-- uses: snapshots, members
WITH totals AS (
    SELECT agency, count(*) AS advert_days, count(DISTINCT property_code) AS adverts,
           count(*) FILTER (live) AS live_adverts,
           count(DISTINCT property_code)
               FILTER (property_code IN (SELECT property_code FROM members)) AS grouped_adverts,
           count(DISTINCT municipality) AS municipalities,
           median(price) FILTER (price > 1 AND operation = 'sale') AS median_sale_price
    FROM snapshots
    WHERE property_code IS NOT NULL
    GROUP BY agency
)
SELECT *, live_adverts / nullif(sum(live_adverts) OVER (), 0) AS live_share,
       rank() OVER (ORDER BY live_adverts DESC) AS live_rank
FROM totals
