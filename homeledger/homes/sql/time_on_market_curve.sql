-- uses: home_lifespans
WITH durations AS (
    SELECT operation, days_on_market,
           count(*) FILTER (NOT live) AS removed, count(*) FILTER (live) AS still_live
    FROM home_lifespans
    WHERE first_date > (SELECT min(dlt_scrape_date) FROM snapshots)
    GROUP BY ALL
), steps AS (
    SELECT operation, days_on_market,
           (SELECT sum(removed + still_live)::BIGINT FROM durations
            WHERE operation IS NOT DISTINCT FROM d.operation AND days_on_market >= d.days_on_market)
               AS at_risk,
           removed, still_live
    FROM durations d
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY operation ORDER BY days_on_market)
    AS survival
FROM steps
