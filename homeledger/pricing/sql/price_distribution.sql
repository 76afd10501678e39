-- uses: home_snapshots
WITH banded AS (
    SELECT dlt_scrape_date, operation, floor(price / width) * width AS band_start
    FROM home_snapshots JOIN (VALUES ('sale', 50000), ('rent', 250)) w(operation, width)
         USING (operation)
    WHERE price > 1
)
SELECT DISTINCT *,
       count(*) OVER (PARTITION BY dlt_scrape_date, operation, band_start) AS homes,
       homes / count(*) OVER (PARTITION BY dlt_scrape_date, operation) AS share,
       cume_dist() OVER (PARTITION BY dlt_scrape_date, operation ORDER BY band_start)
           AS cumulative_share
FROM banded
