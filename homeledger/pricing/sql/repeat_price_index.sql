-- uses: snapshots
WITH links AS (
    SELECT n.province, n.operation, n.dlt_scrape_date, count(o.price) AS matched,
           coalesce(geomean(n.price / o.price), 1) AS link
    FROM snapshots n
    LEFT JOIN snapshots o
      ON o.property_code = n.property_code AND o.scrape_no = n.scrape_no - 1
     AND o.price > 1 AND n.price > 1 AND n.price / o.price BETWEEN 0.5 AND 2
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY province, operation ORDER BY dlt_scrape_date)
    AS price_index
FROM links
